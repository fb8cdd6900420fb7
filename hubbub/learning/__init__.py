"""Models trained on the stored posts with Spark MLlib."""

import json
import re
import sys
from types import SimpleNamespace
from unittest.mock import MagicMock

import numpy as np
import pytest
from hubbub.sources.models import spacy_tagger, transformers_classifier

FLOAT, INT64 = 1, 7


def encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


def encode_protobuf_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message, the serialization format used by ONNX."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            content = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(content))
                + content
            )
    return encoded


def build_product_model(embeddings: np.ndarray) -> bytes:
    """Build an ONNX model whose logits are the element-wise product of the `embeddings` rows for the token IDs."""

    def encode_value_info(name: str, element_type: int) -> bytes:
        return encode_protobuf_message(
            (1, name),
            (
                2,
                encode_protobuf_message(
                    (1, encode_protobuf_message((1, element_type)))
                ),
            ),
        )

    weights = encode_protobuf_message(
        (1, embeddings.shape[0]),
        (1, embeddings.shape[1]),
        (2, FLOAT),
        (8, "table"),
        (9, embeddings.tobytes()),
    )
    gather_node = encode_protobuf_message(
        (1, "table"), (1, "input_ids"), (2, "rows"), (4, "Gather")
    )
    reduce_attrs = [
        (5, encode_protobuf_message((1, "axes"), (8, 1), (20, 7))),
        (5, encode_protobuf_message((1, "keepdims"), (3, 0), (20, 2))),
    ]
    reduce_node = encode_protobuf_message(
        (1, "rows"), (2, "logits"), (4, "ReduceProd"), *reduce_attrs
    )
    io_fields = [
        (11, encode_value_info("input_ids", INT64)),
        (11, encode_value_info("attention_mask", INT64)),
        (12, encode_value_info("logits", FLOAT)),
    ]
    graph = encode_protobuf_message(
        (1, gather_node), (1, reduce_node), (2, "product"), (5, weights), *io_fields
    )
    return encode_protobuf_message(
        (1, 8), (8, encode_protobuf_message((2, 13))), (7, graph)
    )


class FakeWordTokenPipeline:
    """Fake ``transformers`` pipeline that tokenizes on whitespace and accepts at most ten tokens."""

    model_max_length = 10
    model = SimpleNamespace(config=None)

    def __init__(self, task, model):
        assert (task, model) == ("zero-shot-classification", "some-model")
        self.tokenizer = MagicMock(
            side_effect=self._tokenize, model_max_length=self.model_max_length
        )

    def _tokenize(self, *texts, **_):
        offsets = [
            match.span() for text in texts for match in re.finditer(r"\S+", text)
        ]
        return {"input_ids": offsets, "offset_mapping": offsets}

    def __call__(self, texts, labels, hypothesis_template):
        assert all(
            len(f"{text} {hypothesis_template}".split()) <= self.model_max_length
            for text in texts
        )
        return [
            {"labels": labels[::-1], "scores": ["good" not in text, "good" in text]}
            for text in texts
        ]


def test_transformers_classifier_does_not_truncate_long_text(monkeypatch):
    loader = transformers_classifier("some-model")
    monkeypatch.setitem(
        sys.modules, "transformers", SimpleNamespace(pipeline=FakeWordTokenPipeline)
    )
    predictions = loader()(
        ["", 6 * "so " + "good", 27 * "so " + "good"],
        ["positive", "negative"],
        "It is {}.",
    )
    assert [prediction["scores"][0] for prediction in predictions] == [0.0, 1.0, 0.25]


def test_spacy_is_imported_lazily_on_model_load(monkeypatch):
    loader = spacy_tagger("some-tagger")
    monkeypatch.setitem(
        sys.modules, "spacy", SimpleNamespace(load=lambda name, exclude: name)
    )
    assert loader() == "some-tagger"

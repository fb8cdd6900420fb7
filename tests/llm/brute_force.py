"""Brute-force reference implementations used to verify the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

_LOWER_CASE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def _words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER_CASE))


def _ngrams(words: list[str], width: int) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    return _ngrams(_words(text, r"[^\x20\x09-\x0D]+"), width)


def near_duplicate_groups(
    texts: dict[int, str | None], width: int, min_jaccard_pct: int = 80
) -> list[tuple[int, int, int]]:
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, b), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if (
            100 * overlap
            >= min_jaccard_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and b not in groups[a]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(doc_shingles), min(groups[doc_id]))
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def index_words(text: str | None) -> list[str]:
    return _words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def windows_by_first_word(items: list[tuple], width: int) -> dict[str, list[tuple]]:
    windows = defaultdict(list)
    for item_id, text in items:
        for window in _ngrams(index_words(text), width):
            windows[window[0]].append((item_id, window))
    return windows


def find_matches(
    text: str | None, windows: dict[str, list[tuple]], slop: int
) -> tuple[int, list]:
    """Return the number of words covered by any window match, and the sorted ids of the matching items."""
    words = index_words(text)
    covered_positions = set()
    matched_ids = set()
    for start, word in enumerate(words):
        for item_id, window in windows.get(word, ()):
            end, limit = start, start + len(window) + slop
            for term in window:
                if term not in words[end:limit]:
                    break
                end = words.index(term, end) + 1
            else:
                covered_positions.update(range(start, end))
                matched_ids.add(item_id)
    return len(covered_positions), sorted(matched_ids - {None})


def _digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit << index % 2, 10))
            for index, digit in enumerate(_digits(text)[::-1])
        )
        % 10
        == 0
    )


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}

PERSONAL_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(_digits(match[0])) <= 19 and _passes_luhn(match[0]),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_digits(match[0])) <= 15,
    ),
}


def rule_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each valid match, sorted by start offset and then by rule order."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def minimax_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the minimum capacity that fits `sizes` into at most `num_shards` contiguous shards, using DP."""
    dp = [sum(sizes[:end]) for end in range(len(sizes) + 1)]
    for _ in range(num_shards - 1):
        dp = [
            min(max(dp[split], sum(sizes[split:end])) for split in range(end + 1))
            for end in range(len(sizes) + 1)
        ]
    return dp[-1]

"""Brute-force reference implementations of the operators, over a mapping from id to text."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import xxhash

Corpus = dict[int, str | None]

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Secret kind -> (pattern, capture group to check, minimum length of that group).
_SECRET_RULES = {
    "assign": (_ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(_WORD_PATTERN, lower(text))


def build_ngrams(words: list[str], k: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + k]) for i in range(len(words) - k + 1)]


def redact_secrets(corpus: Corpus) -> list[tuple]:
    """Return ``(doc_id, n_assign, n_access, n_hex, base_sha256)`` per document."""
    rows = []
    for doc_id, text in corpus.items():
        spans = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, (pattern, group, min_length)) in enumerate(
                _SECRET_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = Counter(kind for _, _, kind, _ in spans)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        rows.append(
            (
                doc_id,
                *[counts[kind] for kind in _SECRET_RULES],
                sha256(serialized_spans),
            )
        )
    return rows


def compute_simhash(text: str | None) -> int:
    words = re.findall(f"[^{_WHITESPACE_CHARS}]+", lower(text))
    shingles = build_ngrams(words, min(4, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    ]
    return int("0" + "".join(majority_bits), 2)


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            fingerprints[a] ^ fingerprints[b]
        ).bit_count() <= max_distance and b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in components.items()}


def find_near_duplicates(corpus: Corpus) -> list[tuple]:
    """Return ``(doc_id, fingerprint, component_id)`` per document."""
    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in corpus.items()}
    return [
        (i, f"{fingerprints[i]:016x}", component)
        for i, component in find_connected_components(fingerprints).items()
    ]


def detect_contamination(corpus: Corpus, items: list[tuple]) -> list[tuple]:
    """Return ``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)`` per document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize_words(text):
            for ngram in build_ngrams(words, min(13, len(words))):
                item_ids_by_ngram[ngram].add(str(item_id))
    ngram_lengths = set(map(len, item_ids_by_ngram))
    rows = []
    for doc_id, text in corpus.items():
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for k in ngram_lengths:
            for start, ngram in enumerate(build_ngrams(words, k)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + k))
                    matched_ids |= item_ids_by_ngram[ngram]
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        digest = sha256(",".join(sorted(matched_ids)))
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                digest,
                is_contaminated,
            )
        )
    return rows


def find_exact_duplicates(corpus: Corpus) -> list[tuple]:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` per document."""
    groups = defaultdict(list)
    for doc_id, text in corpus.items():
        groups[sha256(re.sub(f"[{_WHITESPACE_CHARS}]+", " ", text or ""))].append(
            doc_id
        )
    return [
        (i, min(ids), len(ids), i == min(ids), key)
        for key, ids in groups.items()
        for i in ids
    ]


def repeats(corpus: Corpus, window_size: int = 400) -> list[tuple]:
    """Remove repeated substrings of at least ``window_size`` bytes.

    Return ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` per document.
    """
    encoded = {doc_id: (text or "").encode() for doc_id, text in corpus.items()}
    window_hashes = {
        doc_id: [
            hash(data[i : i + window_size]) for i in range(len(data) - window_size + 1)
        ]
        for doc_id, data in encoded.items()
    }
    hash_counts, rows = Counter(), []
    for doc_hashes in window_hashes.values():
        hash_counts.update(doc_hashes)
    for doc_id, data in encoded.items():
        removal_mask = bytearray(len(data))
        for start, window_hash in enumerate(window_hashes[doc_id]):
            if hash_counts[window_hash] > 1:
                removal_mask[start : start + window_size] = b"\1" * window_size
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        n_spans = sum(is_removed for is_removed, _ in groupby(removal_mask))
        rows.append(
            (
                doc_id,
                len(data),
                len(data) - len(kept_bytes),
                n_spans,
                sha256(kept_bytes),
            )
        )
    return rows


def remove_common_lines(corpus: Corpus) -> list[tuple]:
    """Return ``(doc_id, n_lines, n_dropped, kept_sha256)`` per document."""

    def normalize(line: str) -> str:
        return lower(line).strip(" \t\n\v\f\r")

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in corpus.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    keep_id_by_line = {
        k: max(ids)
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 40 and len(ids) >= 5
    }
    rows = []
    for doc_id, lines in lines_by_doc.items():
        kept_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        rows.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(kept_lines),
                sha256("\n".join(kept_lines)),
            )
        )
    return rows


def label_license_names(corpus: Corpus) -> list[tuple]:
    """Return ``(doc_id, n_words, n_base, first_word, last_word, base_labels)`` per document."""
    label_by_ngram = {
        ("gnu", "general", "public", "license"): "gpl",
        ("apache", "license"): "apache",
        ("cc", "by"): "cc-by",
        ("mit", "license"): "mit",
    }
    rows = []
    for doc_id, text in corpus.items():
        words = tokenize_words(text)
        matches = [
            (i, label_by_ngram[g])
            for k in (2, 4)
            for i, g in enumerate(build_ngrams(words, k))
            if g in label_by_ngram
        ]
        starts = [i for i, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        start_range = min(starts, default=None), max(starts, default=None)
        rows.append((doc_id, len(words), len(matches), *start_range, labels))
    return rows

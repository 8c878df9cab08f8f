"""Naive Python reference implementations that compute the operators' expected results."""

import math
import re
from collections import Counter

import xxhash

_SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _find_spans(text, detectors):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def secrets(text):
    detectors = {
        "assign": (
            f"(?ai){_SECRET_ASSIGNMENT_PATTERN}",
            lambda match: len(match[2]) >= 6,
        ),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
    }
    return _find_spans(text, detectors)


def _extract_digits(match):
    return [int(digit) for digit in match[0] if digit.isdigit()]


def _is_card(match):
    digits = _extract_digits(match)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0


def personal_data(text):
    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", _is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(_extract_digits(match)) <= 15,
        ),
    }
    return _find_spans(text, detectors)


def measures(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        i + k for i, ngram in enumerate(trigrams) if counts[ngram] > 1 for k in range(3)
    }
    return {
        "n_words": len(doc_words),
        "word_chars": sum(map(len, doc_words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(doc_words) < 50 or 2 * len(repeated) > len(doc_words),
    }


def fingerprint(text):
    doc_words = words(lower(text))
    shingles = [
        doc_words[i : i + 3] for i in range(max(len(doc_words) - 2, bool(doc_words)))
    ]
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    bits = "".join(f"{value:064b}" for value in hashes)
    return sum(
        1 << 63 - bit for bit in range(64) if 2 * bits[bit::64].count("1") > len(hashes)
    )


def groups(nodes, has_edge):
    """Return the connected components of the graph defined by the `has_edge` predicate."""
    components = []
    for node in set(nodes):
        adjacent = [
            group
            for group in components
            if any(has_edge(node, other) for other in group)
        ]
        components = [group for group in components if group not in adjacent]
        components.append(frozenset([node]).union(*adjacent))
    return set(components)


def find_overlap(text, items, ngram_size=13):
    """Return the text's word matches, word indexes in shared n-grams, and matching item IDs."""
    word_pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    matches = list(re.finditer(word_pattern, lower(text)))
    doc_words = [match[0] for match in matches]
    matched_indexes = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = re.findall(word_pattern, lower(item_text))
        n = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        first_words = {ngram[0] for ngram in ngrams}
        for start in (i for i, word in enumerate(doc_words) if word in first_words):
            if tuple(doc_words[start : start + n]) in ngrams:
                matched_indexes.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        matches,
        matched_indexes,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def tokens(text):
    return [*words(lower(text)), None]


def unigram_score(text, counts):
    total = counts.total() + 0.1 * (len(counts) + 1)
    return sum(math.log10((counts[token] + 0.1) / total) for token in tokens(text))

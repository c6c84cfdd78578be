"""Naive Python reference implementations that compute the operators' expected results."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from xxhash import xxh64_intdigest

from tests.llm.corpus import WORD_PATTERN

_SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def top_k(items: dict, queries: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = [(sum(a * b for a, b in zip(query, v)), i) for i, v in items.items()]
        ranked = sorted((-score, i) for score, i in scores if i != query_id)[:k]
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)
        ]
    return results


def best_fit_fills(lengths: list[int], capacity: int) -> list[int]:
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= capacity]
        if candidates:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def get_url_verdict(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    path, host = re.split("[?#]", without_scheme[len(host) :])[0], ascii_lower(host)
    matching_rules = [
        (len(h + p), len(h), h + p, verdict)
        for verdict, h, p in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def fingerprint(text: str | None) -> int:
    words = WORD_PATTERN.findall(ascii_lower(text or ""))
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def cluster_fingerprints(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return connected_components(fingerprints, edges)


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(_SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def deduplicate_lines(docs: list[tuple]) -> list[tuple]:
    """Return (id, deduplicated text, original line count, dropped line count) for each (id, text)."""

    def normalise(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    docs_by_line = defaultdict(list)
    for doc_id, text in docs:
        for line_key in {normalise(line) for line in (text or "").split("\n")}:
            docs_by_line[line_key].append((doc_id is not None, doc_id or 0))
    owners = {
        k: max(ids) for k, ids in docs_by_line.items() if len(k) >= 20 and len(ids) >= 3
    }
    rows = []
    for doc_id, text in docs:
        lines, doc_key = (text or "").split("\n"), (doc_id is not None, doc_id or 0)
        retained_lines = [
            line for line in lines if owners.get(normalise(line), doc_key) == doc_key
        ]
        rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return rows


def base_statistics(text: str | None) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )

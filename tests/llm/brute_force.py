"""Brute-force reference implementations of the corpus operators, used as test oracles."""

import math
import re
import zlib
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import groupby

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def simhash(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    majority = [
        "1" if 2 * column.count("1") > len(bits) else "0" for column in zip(*bits)
    ]
    return int("".join(majority) or "0", 2)


def connected_components(fingerprints: set[int], radius: int) -> dict[int, int]:
    """Map each unsigned fingerprint to the smallest one in its connected component."""
    roots: dict[int, int] = {}
    for root in sorted(fingerprints):
        stack = [] if root in roots else [root]
        while stack:
            node = stack.pop()
            roots[node] = root
            neighbors = [
                other for other in fingerprints if (node ^ other).bit_count() <= radius
            ]
            stack += [other for other in neighbors if other not in roots]
            roots.update(dict.fromkeys(neighbors, root))
    return roots


def repeated_spans(texts: list, window_size: int) -> list[list[tuple[int, int]]]:
    """Return the maximal spans covered by repeated windows in each byte string or word tuple."""

    def hash_windows(text):
        return (
            hash(text[i : i + window_size]) for i in range(len(text) - window_size + 1)
        )

    hash_counts = Counter(
        window_hash for text in texts for window_hash in hash_windows(text)
    )
    result = []
    for text in texts:
        spans: list[tuple[int, int]] = []
        for i, window_hash in enumerate(hash_windows(text)):
            if hash_counts[window_hash] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + window_size))
        result.append(spans)
    return result


def remove_spans(text, spans: list[tuple[int, int]]) -> list:
    removed = {i for start, end in spans for i in range(start, end)}
    return [item for i, item in enumerate(text) if i not in removed]


def minimax_shard_size(sizes: list[int], n_shards: int) -> int:
    @cache
    def solve(start: int, shards_left: int) -> int:
        if shards_left == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), solve(end, shards_left - 1)) for end in ends
        )

    return solve(0, n_shards)


def run_sizes(keys: list, sizes: list[int]) -> list[int]:
    """Return the total size of each run of consecutive equal keys."""
    runs = groupby(zip(keys, sizes), key=lambda pair: pair[0])
    return [sum(size for _, size in run) for _, run in runs]


def quality_metrics(text: str | None) -> dict:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeat_words = sum(
        end - start for start, end in repeated_spans([tuple(tokens)], 3)[0]
    )
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens),
    }


def mix_targets(
    sizes: dict, weights: dict, volume: float = 1.0, max_rate: int = 3
) -> dict:
    capped: dict = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget = volume * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[source] for source in uncapped)
        targets = {
            s: budget * weights[s] / total_weight if total_weight else 0.0
            for s in uncapped
        }
        over_cap = {
            s: max_rate * sizes[s]
            for s, n in targets.items()
            if n > max_rate * sizes[s]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap


class NgramModel:
    """Interpolated n-gram model computed from its recursive definition, without an automaton."""

    def __init__(self, texts: list, order: int, trust: float, prior: float):
        self.order = order
        self.trust = trust
        self.prior = prior
        self.counts, self.histories = Counter(), Counter()
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:], token] += 1
                    self.histories[history[start:]] += 1
        self.vocabulary = {token for history, token in self.counts if not history}

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = ("", *words(ascii_lower(text)), "")
        return [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history: tuple, token: str) -> float:
        count = self.counts[history, token]
        total = self.histories[history]
        if not history:
            return (count + 0.5) / (total + 0.5 * (len(self.vocabulary) + 1))
        weight = self.trust * total / (total + self.prior)
        return weight * count / max(total, 1) + (1 - weight) * self.probability(
            history[1:], token
        )

    def figures(self, text: str | None) -> dict:
        ngrams = self.events(text)
        return {
            "n_tokens": len(ngrams),
            "n_known": sum(token in self.vocabulary for _, token in ngrams),
            "train_tokens": self.histories[()],
            "base_score": sum(
                math.log10(self.probability((), token)) for _, token in ngrams
            ),
            "score": sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        }


def fit_witten_bell(urls: list[str], context_len: int):
    """Fit a model to `urls` and return a scorer for a URL's mean log-likelihood per character."""

    def get_ngrams(url: str) -> list[str]:
        padded = "\x02" * context_len + ascii_lower(url) + "\x03"
        return [
            padded[i : i + context_len + 1] for i in range(len(padded) - context_len)
        ]

    counts = Counter(
        g[n:] for url in urls for g in get_ngrams(url) for n in range(context_len + 1)
    )
    totals, n_types = Counter(), Counter()
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count
        n_types[ngram[:-1]] += 1

    def get_prob(ngram: str) -> float:
        backoff = get_prob(ngram[1:]) if ngram[1:] else 1 / 256
        context = ngram[:-1]
        if not totals[context]:
            return backoff
        return (counts[ngram] + n_types[context] * backoff) / (
            totals[context] + n_types[context]
        )

    return lambda url: sum(math.log(get_prob(g)) for g in get_ngrams(url)) / len(
        get_ngrams(url)
    )


def _digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _is_card(text: str) -> bool:
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(_digits(text)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(_digits(str(luhn_terms))) % 10 == 0


# Regex and match validator for each kind of structured PII.
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(_digits(text)) <= 15),
}


def find_structured_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def periodic_runs(tokens: list, min_words: int) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run, trying all periods in ascending order."""
    periods: dict[tuple[int, int], int] = {}
    for period in range(1, len(tokens) // 2 + 1):
        match_mask = bytes(a == b for a, b in zip(tokens, tokens[period:]))
        for match in re.finditer(b"\x01+", match_mask):
            if (length := len(match[0]) + period) >= max(min_words, 2 * period):
                periods.setdefault((match.start(), length), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapsed(tokens: list[str], runs: list[tuple[int, int, int]]) -> str:
    return " ".join(
        remove_spans(tokens, [(i + period, i + length) for i, length, period in runs])
    )


def feature_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def feature_buckets(
    text: str | None, max_order: int = 3, n_buckets: int = 10_000
) -> list[int]:
    tokens = feature_words(text)
    return [
        zlib.crc32(" ".join(tokens[i : i + n]).encode()) % n_buckets
        for n in range(1, max_order + 1)
        for i in range(len(tokens) - n + 1)
    ]


def importance_resample(
    docs: list[tuple], target_texts: list, percent: int = 5
) -> list[tuple]:
    """Return (doc_id, n_features, weight, score, rank) for each (doc_id, text, ...) row."""
    features = [feature_buckets(text) for _, text, *_ in docs]
    source = Counter(bucket for doc_features in features for bucket in doc_features)
    target = Counter(
        bucket for text in target_texts for bucket in feature_buckets(text)
    )
    n_source = source.total() + 10_000
    n_target = target.total() + 10_000
    log_ratios = [
        math.floor(
            1000 * math.log((target[n] + 1) * n_source / ((source[n] + 1) * n_target))
        )
        for n in range(10_000)
    ]
    rows = []
    for (doc_id, *_), doc_features in zip(docs, features):
        id_hash = int(
            sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        weight = sum(log_ratios[bucket] for bucket in doc_features)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        rows.append([doc_id, len(doc_features), weight, weight + gumbel_noise, None])
    candidates = [
        row for row, doc in zip(rows, docs) if len(feature_words(doc[1])) >= 20
    ]
    candidates.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row[4] = rank
    return list(map(tuple, rows))


def _slot_type(token: str) -> str | None:
    if token.isdigit():
        return "<number>"
    return "<unit>" if token in ("kg", "km") else "<name>" if token.istitle() else None


def _matches_template(pairs: list[tuple[str, str]]) -> bool:
    return all(
        new == old or (_slot_type(old) and _slot_type(new) == _slot_type(old))
        for new, old in pairs
    )


def _is_leak(pairs: list[tuple[str, str]], is_full_match: bool) -> bool:
    bindings: dict[str, str] = {}
    slots = [_slot_type(old) for _, old in pairs]
    for (new, old), slot in zip(pairs, slots):
        if slot != "<number>" and bindings.setdefault(old, new) != new:
            return False
    evidence = {
        n
        for n, (new, old) in enumerate(pairs)
        if new == old and slots[n] in (None, "<name>")
    }
    if is_full_match and evidence:
        evidence |= {n for n in range(len(slots)) if n == 0 or slots[n] != slots[n - 1]}
    return len(evidence) >= 6


def contamination(text: list[str], items: list[list[str]]) -> tuple:
    """Check every alignment of the text against each benchmark item.

    Returns (contaminated, window count, first item ID, quoted, reparameterised).
    """
    exact_hits, template_hits = set(), set()
    for item_id, item in enumerate(items):
        window_size = min(len(item), 12)
        for offset in range(-len(item), len(text)):
            start = max(offset, 0)
            pairs = list(zip(text[start:], item[start - offset :]))
            windows = [
                pairs[i : i + window_size] for i in range(len(pairs) - window_size + 1)
            ]
            for run in re.finditer(b"\x01+", bytes(map(_matches_template, windows))):
                match = pairs[run.start() : run.end() + window_size - 1]
                for i in range(*run.span()):
                    if all(new == old for new, old in windows[i]):
                        exact_hits.add((item_id, window_size, start + i))
                    if _is_leak(match, len(match) == len(item)):
                        template_hits.add((item_id, window_size, start + i))
    n_exact, n_windows = (
        len({hit[1:] for hit in hits})
        for hits in (exact_hits, exact_hits | template_hits)
    )
    first_item_id = min(exact_hits | template_hits, default=[None])[0]
    return n_windows > 0, n_windows, first_item_id, n_exact > 0, n_windows > n_exact


def violates_quality_rule(text: str | None) -> bool:
    metrics = quality_metrics(text)
    lines = list(filter(words, (text or "").split("\n")))
    too_many_symbols = 10 * metrics["n_symbols"] > 3 * metrics["n_words"]
    return (
        metrics["base_failed"]
        or too_many_symbols
        or 2 * metrics["n_dup_lines"] > len(lines)
    )


def rejected_hosts(failures: dict[str, list[bool]]) -> set[str]:
    """Return the hosts whose smoothed failure rate exceeds 0.5.

    The beta prior is fitted with Kleinman's method of moments, weighting hosts by size.
    """
    sizes = list(map(len, failures.values()))
    total = sum(map(len, failures.values()))
    mean = sum(map(sum, failures.values())) / total
    sum_sq = sum(
        len(flags) * (sum(flags) / len(flags) - mean) ** 2
        for flags in failures.values()
    )
    dof = sum(1 - size / total for size in sizes)
    scale = sum(size * (1 - size / total) for size in sizes) - dof
    prior_strength = min(
        max(scale / (sum_sq / (mean * (1 - mean)) - dof) - 1, 2), 10_000
    )
    rates = {
        h: (sum(flags) + mean * prior_strength) / (len(flags) + prior_strength)
        for h, flags in failures.items()
    }
    return {host for host, rate in rates.items() if rate > 0.5}

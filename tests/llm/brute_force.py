"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache


def duplicate_byte_masks(
    texts: dict[int, str | None], depth: int
) -> dict[int, list[bool]]:
    """Return a mask per text marking the bytes covered by a previously seen window of ``depth`` bytes."""
    seen, masks = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        masks[doc_id] = [False] * len(data)
        for start in range(len(data) - depth + 1):
            window = data[start : start + depth]
            if window in seen:
                masks[doc_id][start : start + depth] = [True] * depth
            seen.add(window)
    return masks


def edit_distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


class KatzBackoffModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order: int, k: int = 5):
        self.order, self.k = order, k
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for offset in range(order):
                    self.followers[context[offset:]][token] += 1
        self.frequencies = Counter(
            (len(context), n)
            for context, counts in self.followers.items()
            for n in counts.values()
        )
        self.budget, self.weight = cache(self.budget), cache(self.weight)

    def events(self, text):
        tokens = (
            ["start"] * (self.order - 1)
            + (text or "").encode().lower().split()
            + ["end"]
        )
        return [
            (tuple(tokens[n - self.order + 1 : n]), tokens[n])
            for n in range(self.order - 1, len(tokens))
        ]

    def discounted(self, context, count: int) -> float:
        n = [self.frequencies[len(context), r] for r in range(self.k + 2)]
        if (
            count > self.k
            or not n[1]
            or (correction := (self.k + 1) * n[self.k + 1] / n[1]) == 1
        ):
            return count
        ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
            1 - correction
        )
        return count * ratio if 0 < ratio <= 1 else count

    def budget(self, context) -> tuple[float, float]:
        counts = self.followers.get(context, {}).values()
        reserved_mass = sum(count - self.discounted(context, count) for count in counts)
        return (reserved_mass, sum(counts)) if reserved_mass else (1, sum(counts) + 1)

    def weight(self, context) -> float:
        reserved_mass, total = self.budget(context)
        lower_order_mass = sum(
            self.probability(context[1:], token)
            for token in self.followers.get(context, ())
        )
        return reserved_mass / total / (1 - lower_order_mass)

    def probability(self, context, token) -> float:
        reserved_mass, total = self.budget(context)
        if count := self.followers.get(context, {}).get(token):
            return self.discounted(context, count) / total
        return (
            self.weight(context) * self.probability(context[1:], token)
            if context
            else reserved_mass / total
        )

    def score(self, text) -> float:
        return sum(math.log10(self.probability(*ngram)) for ngram in self.events(text))

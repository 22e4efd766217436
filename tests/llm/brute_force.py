"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import combinations

from tests.llm.texts import split_words

Texts = Mapping[int, str | None]


def ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def unrepeated_words(texts: Texts, n: int) -> dict[int, list[str]]:
    ngram_counts = Counter(
        ngram for text in texts.values() for ngram in ngrams(split_words(text), n)
    )
    retained_words = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        starts = (
            i for i, ngram in enumerate(ngrams(words, n)) if ngram_counts[ngram] > 1
        )
        duplicate_positions = {
            start + offset for start in starts for offset in range(n)
        }
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return retained_words


def copy_groups(texts: Texts) -> dict[int, tuple[int, int]]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    return {
        doc_id: (min(group)[1], len(group))
        for group in groups.values()
        for _, doc_id in group
    }


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(ngrams(words, min(shingle_size, len(words)))) if words else set()


def is_jaccard_similar(left: set, right: set, threshold_pct: int) -> bool:
    min_size, max_size = sorted((len(left), len(right)))
    if not min_size or 100 * min_size < threshold_pct * max_size:
        return False
    return 100 * len(left & right) >= threshold_pct * len(left | right)


def find_near_duplicate_clusters(
    texts: Texts, shingle_size: int
) -> dict[int, tuple[int, int]]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    labels = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        if labels[left] != labels[right] and is_jaccard_similar(
            shingle_sets[left], shingle_sets[right], 80
        ):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return {doc_id: (len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in texts}


def get_line_word_sets(texts: Texts) -> dict[tuple[int, int], set[str]]:
    return {
        (doc_id, line_number): set(split_words(line))
        for doc_id in sorted(texts)
        for line_number, line in enumerate((texts[doc_id] or "").split("\n"))
    }


def find_near_duplicate_lines(texts: Texts, threshold_pct: int) -> set[tuple[int, int]]:
    pairs = combinations(get_line_word_sets(texts).items(), 2)
    return {
        right_key
        for (_, left), (right_key, right) in pairs
        if is_jaccard_similar(left, right, threshold_pct)
    }

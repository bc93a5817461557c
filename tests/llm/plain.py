"""Naive reference implementations of the corpus operators, used as test oracles."""

import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import accumulate, combinations, groupby

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallymark.llm.pieces import DEFAULT_MODEL
from tallymark.llm.tokens import resolve_vocabulary_path


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


@cache
def tokenizer(path=None):
    hf_tokenizer = Tokenizer.from_file(resolve_vocabulary_path(path))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def token_ids(text, eos_id, path=None):
    return [*tokenizer(path).encode(text or "", add_special_tokens=False).ids, eos_id]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def crc32(ids):
    return zlib.crc32(pack_token_ids(ids))


def unigram_scores(training_texts, texts):
    """Yield ``n_tokens, n_known, train_tokens, base_score`` for each text."""
    counts = Counter(
        token for text in training_texts for token in [*words(lower(text)), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    for text in texts:
        token_counts = [counts[token] for token in [*words(lower(text)), None]]
        score = math.fsum(math.log10((count + 0.1) / total) for count in token_counts)
        yield len(token_counts), sum(map(bool, token_counts)), counts.total(), score


def find_repeated_spans(texts, window_size):
    """Yield each text's removed ``(start, length)`` spans and remaining bytes, in corpus order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        spans = [
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", removal_mask)
        ]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def shingles(text, n):
    tokens = words(lower(text))
    return {
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, bool(tokens)))
    }


def find_components(rows, n, threshold):
    """Yield ``doc_id, n_shingles, component_id`` by comparing ``doc_id, text`` rows pairwise."""
    shingle_sets = [shingles(text, n) for _, text in rows]
    min_jaccard = Fraction(str(threshold))
    components = [{idx} for idx in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and j not in components[i]
            and overlap >= min_jaccard * (len(left) + len(right) - overlap)
        ):
            for idx in (merged := components[i] | components[j]):
                components[idx] = merged
    for (doc_id, _), shingle_set, component in zip(rows, shingle_sets, components):
        yield doc_id, len(shingle_set), min(
            {rows[idx][0] for idx in component} - {None}, default=None
        )


def quality_counts(text):
    """Return ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def license_phrases(text):
    """Return ``n_words, n_base, first_word, last_word, base_labels``."""
    tokens = alphanumeric_words(text)
    phrases = {
        "apache-2": ["apache", "license", "version", "2"],
        "cc-by-nc": ["cc", "by", "nc"],
        "mit": ["under", "the", "mit", "license"],
    }
    matches = [
        (label, pos)
        for label, phrase in phrases.items()
        for pos in range(len(tokens))
        if tokens[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for _, pos in matches]
    labels = ",".join(label for label, _ in groupby(label for label, _ in matches))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def spelling_groups(counts, min_count_ratio=10):
    """Yield ``word, form, root, n, n_near, form_n`` by enumerating all single-character edits."""
    alphabet = set("".join(counts))
    neighbors = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            for letter in ["", *alphabet - {word[i]}]:
                if (candidate := word[:i] + letter + word[i + 1 :]) in counts:
                    neighbors[word].add(candidate)
                    neighbors[candidate].add(word)
    forms = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w)) for word in neighbors
    }
    forms = {
        word: form
        for word, form in forms.items()
        if counts[form] >= min_count_ratio * counts[word]
    }
    for word in sorted(counts):
        root, form = word, forms.get(word)
        while root in forms:
            root = forms[root]
        yield word, form, root, counts[word], len(neighbors[word]), counts.get(form)


def contamination(text, items, window_size, containment=1, ngram_size=3):
    """Return the word count, matched word positions and matched item IDs by brute-force search."""
    tokens = alphanumeric_words(text)
    matched_positions = set()
    matched_ids = set()
    positions = defaultdict(list)
    for i, word in enumerate(tokens):
        positions[word].append(i)
    for item_id, item in items:
        item_tokens = alphanumeric_words(item)
        for window_start in range(
            max(len(item_tokens) - window_size + 1, bool(item_tokens))
        ):
            window = item_tokens[window_start : window_start + window_size]
            offsets = range(max(len(window) - ngram_size + 1, 1))
            starts = {
                i - offset for offset in offsets for i in positions[window[offset]]
            }
            for start in starts:
                span = tokens[start : start + len(window)]
                n_matches = sum(
                    span[i : i + ngram_size] == window[i : i + ngram_size]
                    for i in offsets
                )
                if 0 <= start <= len(tokens) - len(
                    window
                ) and n_matches >= containment * len(offsets):
                    matched_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return len(tokens), matched_positions, sorted(matched_ids - {None})


@cache
def piece_model():
    return SentencePieceProcessor(
        model_file=resolve_vocabulary_path(None, DEFAULT_MODEL)
    )


def token_groups(text):
    """Return the aligned groups of A and B token IDs, and all ID pairs whose byte spans overlap."""
    a_ids = token_ids(f" {text}", 0)[:-1]
    b_ids = piece_model().encode(text or "")
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("\u2581", " ").encode()
        )
        for piece in map(piece_model().id_to_piece, b_ids)
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [], []
    sizes = [len(tokenizer().id_to_token(token_id)) for token_id in a_ids], list(
        map(len, pieces)
    )
    byte_to_token = [
        [i for i, size in enumerate(side) for _ in range(size)] for side in sizes
    ]
    links = [(a_ids[a], b_ids[b]) for a, b in set(zip(*byte_to_token, strict=True))]
    a_ends, b_ends = (
        {end: n for n, end in enumerate(accumulate(s, initial=0))} for s in sizes
    )
    boundaries = sorted(a_ends.keys() & b_ends.keys())
    groups = [
        (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]])
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return groups, links


def written(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def compute_alignments(texts):
    """Yield ``n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` for each text."""
    aligned = list(map(token_groups, texts))
    counts = Counter(link for _, links in aligned for link in set(links))
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    for groups, links in aligned:
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(counts[link] == max_counts[link[0]] for link in links)
        yield *sizes, len(groups), len(links), n_best, sum(
            map(counts.get, links)
        ), groups

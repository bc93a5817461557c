"""Small test corpora. All text is synthetic, including the low-quality text and toxic words."""

import random
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.helpers import make_arrow_table, make_df

TEXTS_SCHEMA = "doc_id bigint, text string"
DOCUMENTS_SCHEMA = f"{TEXTS_SCHEMA}, lang string, source string, n_chars bigint"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

SYLLABLES = {"en": "th an er on re ed in", "de": "sch ung ä ber keit ei zu"}
VOCABULARY = {
    lang: [
        "".join(parts)
        for n in (1, 2, 3, 4)
        for parts in product(syllables.split(), repeat=n)
    ]
    for lang, syllables in SYLLABLES.items()
}
TOXIC_WORDS = ["grubble", "snark"]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row_key block row id key serial size rank kept score start length ids words
    count n name label is_target is_good held_out domain epoch budget first tree carried""".split()


def prose(rng, n_words, lang="en"):
    """Generate sentences and paragraphs whose word frequencies follow Zipf's law."""
    vocabulary = VOCABULARY[lang]
    words = [
        vocabulary[int(len(vocabulary) ** rng.random()) - 1] for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).rstrip()


def junk(rng, n_words, lang="en"):
    words = prose(rng, n_words, lang).split()
    return rng.choice(
        [
            " ".join(word + rng.choice(["###", "$$$"]) for word in words),
            " ".join(f"{word.upper()}!!" for word in words),
            " | ".join(words),
            " ".join(words[:1] * n_words),
        ]
    )


def apply_random_edits(rng, text, n_edits):
    """Return ``text`` with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_edge_case_rows():
    """Build ``doc_id, text`` rows with nulls, blanks, Unicode, long text, ties and duplicates."""
    rng = random.Random(0)
    dup_text = prose(rng, 120)
    german_text = prose(rng, 90, "de")
    texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "One",
        "one",
        "two  Words",
        "a b c\n\n\na b c\n \na b c\r\n",
        "no\u00a0break \u2003 em\u0085 \u3000x \x1c y\x00z  'll it's 12,5. \n\n Ends in space ",
        "İstanbul \u212aelvin ÉCOLE école e\u0301 \U0001f3c6\U0001f3c6 字字 <|endoftext|> end",
        "é" * 400,
        "ha " * 3000,
        "x" * 5000,
        dup_text,
        dup_text,
        dup_text.upper(),
        f"{german_text} {dup_text}",
        prose(rng, 160_000),
    ]
    rows = list(enumerate(texts, start=3))
    rows += [
        (None, german_text),
        (None, None),
        (-5, dup_text[:300]),
        (2**62 + 1, dup_text[200:]),
    ]
    return (
        rows + [(40, prose(rng, 70)), (40, prose(rng, 60))] + [(41, prose(rng, 80))] * 3
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("other") for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]}
    )


def make_edge_case_df(spark):
    return with_conflicting_columns(make_df(spark, make_edge_case_rows(), TEXTS_SCHEMA))


def sort_rows(rows):
    """Sort rows in the same order as :func:`tests.helpers.collect_sorted`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def write_corpus(data_dir, documents, labels):
    pq.write_table(
        make_arrow_table(documents, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(make_arrow_table(labels, LABELS_SCHEMA), data_dir / "labels.parquet")
    return str(data_dir)

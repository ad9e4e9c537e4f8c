"""Small synthetic corpora for tests."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

from lotclock.operators.bounded import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = """
    score kept keep_id group_size length size count row copies salt key start spans component_id
    first_id label words hits taken target offset sequence_id docs listed chosen best content
""".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def generate_text(
    n_words: int, seed: object, alphabet: str = "abcdefghijklmnopé"
) -> str:
    """Generate sentences of random words."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Replace ``n_edits`` randomly chosen words with new tokens."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


LONG_TEXT = generate_text(60_000, "long")
# Null, blank, short and very long texts, extreme and null ids, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (-(2**63), None),
    (-7, ""),
    (-6, " \t\r\n\x0b\x0c"),
    (-5, "😀 \x00 İK 1"),
    (-4, LONG_TEXT),
    (-3, "a row that is repeated"),
    (-3, "a row that is repeated"),
    (-2, "an id with two texts"),
    (-2, "the greater of the two"),
    (None, "a row without an id"),
    (2**63 - 1, None),
]


def corpus(spark, rows, add_conflicts: bool = True):
    """Build a three-partition documents DataFrame from (id, text, language, source) tuples."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    docs = create_local_df(spark, padded_rows, SCHEMA).repartition(3, "text")
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS * add_conflicts)
    )


def texts_by_id(rows) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text, in ascending id order."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def write_corpus(folder, rows, labels) -> str:
    """Write ``documents`` from (id, text, source) and ``labels`` from (id, toxic) to ``folder``."""
    doc_rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx",
            "source": source,
            "n_chars": len(text or ""),
        }
        for doc_id, text, source in rows
    ]
    label_rows = [
        {"doc_id": doc_id, "quality": 1, "toxic": toxic} for doc_id, toxic in labels
    ]
    pq.write_table(pa.Table.from_pylist(doc_rows), folder / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(label_rows), folder / "labels.parquet")
    return str(folder)

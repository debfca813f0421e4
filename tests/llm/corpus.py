"""Synthetic texts and DataFrame builders for the corpus tests."""

import random
import re

import duckdb

from routegraph.core.reshaping import create_literal_table

# Two synthetic languages, each with its own syllables and function words.
_LANGUAGES = {
    "north": (
        ["kor", "th", "ung", "ra", "sk", "vel", "on", "wy"],
        ["og", "det", "som", "av"],
    ),
    "south": (
        ["ía", "lle", "mi", "ño", "que", "ba", "é", "zu"],
        ["el", "de", "y", "la"],
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 34 !!",
    "Ünï CASE case ünï ΣΑΣ İ",
    "  two  spaces \n and a no-break　 space  ",
    "tab\tsep\r\nlines\n\nlines\n\nlines\n",
    "nul\x00byte 🙂🙂 日本語のテキスト",
    "▁ a▁ ▁b ▁▁  c <s> </s> <unk> <|endoftext|> x<|endoftext|> it's ",
    "a b c a b c a b c d",
    "w" * 30_000,
    "same text twice",
    "same text twice",
]


def generate_text(seed, n_words, lang="north"):
    """Generate deterministic text of ``n_words`` words in a synthetic language."""
    rng = random.Random(f"{lang}{seed}")
    syllables, function_words = _LANGUAGES[lang]

    def generate_word():
        stem = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return (
            rng.choice(function_words)
            if rng.random() < 0.35
            else stem + rng.choice([""] * 9 + [".", ",", ".\n"])
        )

    return " ".join(generate_word() for _ in range(n_words)).replace("\n ", "\n")


def apply_random_edits(text, n_edits, seed):
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(n_edits):
        position = rng.randrange(len(words))
        n_removed, n_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + n_removed] = [f"edit{seed}x{edit_index}"] * n_added
    return " ".join(words)


def split_words(text):
    """Split the text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def documents(spark, texts, ids=None, langs=None, partitions=3):
    """Build a ``doc_id, text, lang`` DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    rows = list(zip(ids or range(len(texts)), texts, langs or [None] * len(texts)))
    return create_literal_table(
        spark, rows, "doc_id bigint, text string, lang string"
    ).repartition(partitions)


def benchmark(spark, items):
    """Build an ``item_id, text`` DataFrame with sequential IDs from 0."""
    return create_literal_table(
        spark, list(enumerate(items)), "item_id bigint, text string"
    )


def make_turns_df(spark, rows):
    """Build a ``conv_id, turn, role, text`` DataFrame."""
    return create_literal_table(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    ).repartition(3)


def run_sql(statement, docs=None, **extra_tables):
    """Run DuckDB SQL against ``docs`` (registered as ``documents``) and any extra tables, and return the rows."""
    with duckdb.connect() as connection:
        for name, df in {"documents": docs, **extra_tables}.items():
            if df is not None:
                connection.register(name, df.toArrow())
        return connection.sql(statement).fetchall()


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

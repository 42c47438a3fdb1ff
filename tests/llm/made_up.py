"""Synthetic test data: texts, pages and vectors, including low-quality and corrupted text."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": LABEL_SCHEMA,
    "pages": PAGE_SCHEMA,
    "embeddings": EMBEDDING_SCHEMA,
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "row_key",
        "node",
        "root",
        "members",
        "lane",
        "lanes",
        "copies",
        "times",
        "id",
        "key",
        "digest",
    ),
    *(
        "words",
        "body",
        "size",
        "score",
        "kept",
        "n_tokens",
        "host",
        "verdict",
        "vector",
        "part",
        "odd.name",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "  two  spaces   three \n\n and lines \n",
    "It's I'LL we'Ve 'd ''s don't. 'tis",
    "<|endoftext|>",
    "a  <|endoftext|>  b<|startoftext|><|endoftext|>.\n <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul ǅ ß ẞ ﬁ e\u0301 \u0301x \u212b \u1100\u1161\u11a8",
    "no\xa0break \xa0 wide\u3000space \u2003 \u2028 \x85 \x1c \x1f \u200b \ufeff end",
    "12345 ½ ٣٤ 1,000.50 x1y2",
    "👩‍👩‍👧 🇹🇭 \U0001fae9 \U000323b0 น้ำท่วม 洪水 \x00 \x7f \ufffd",
    "word.Next,then;so:but!why?\nline</w>",
    "a" * 5000 + " " + "ab" * 3000 + "!" * 2000 + " " * 700 + "x",
]

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa".split()
_FUNCTION_WORDS = "the of and to in that is was".split()


def prose(seed, words=120):
    """Generate sentences of synthetic words."""
    rng = random.Random(seed)
    text = ""
    starts_sentence = True
    for i in range(words):
        word = (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        text += word.capitalize() if starts_sentence else word
        starts_sentence = i == words - 1 or rng.random() < 0.1
        text += rng.choice([". ", ".\n"]) if starts_sentence else " "
    return text.strip()


def junk(seed):
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(seed).split()
    return [
        " ".join(word + "#$%" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(words[:2] * 60),
    ][seed % 4]


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_edge_case_tables():
    """Build small tables with nulls in every column, empty and long texts, duplicate content and duplicate rows."""
    texts = [
        *map(prose, range(60)),
        *map(junk, range(100, 120)),
        *(prose(1), replace_random_words(prose(2), 0, 1), prose(999, 30_000)),
        *EDGE_CASE_TEXTS,
    ]
    sources = ["web", "Web", "книги", None]
    documents = [
        (i, text, "en", sources[i % 4], text and len(text) or None)
        for i, text in enumerate(texts)
    ]
    labels = [(i, int(i < 60)) for i in range(80)] + [
        (3, 1),
        (80, None),
        (None, 0),
        (5000, 1),
    ]

    body = f"<p>{prose(7)}</p>"
    urls = [
        *(
            "https://example.com/en/1",
            "http://WWW.Example.COM/en/1?x=/",
            "http://a.www.example.com/en/#top",
        ),
        *(
            "https://example.com/de/",
            "https://example.com",
            "https://notexample.com/en/",
            "https://example.com:80/en/",
        ),
        *(
            "ftp://a.net/es/x",
            "https://a.net/ES/x",
            "https://É.net?/fr/",
            "a.net/es/",
            "x://y://z/\r\n ü",
            "",
            None,
        ),
    ]
    htmls = [
        body,
        body,
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        None,
        "",
        "\r\n\r\nWARC/1.1\r\n" * 20,
        "y" * 300_000,
    ]
    pages = [(50 - i, url, htmls[i % len(htmls)]) for i, url in enumerate(urls)]

    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(6, 8))
    vectors = [(centroids[i % 6] + rng.normal(0, 0.25, 8)).tolist() for i in range(90)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [None] + [1.0] * 7,
        [float("nan")] * 8,
        [float("inf")] + [1.0] * 7,
    ] * 2
    edge_case_vectors = [
        [1.0] * 8,
        [1.0] * 8,
        [3e30] * 8,
        [1e-30] * 8,
        [1.0] * 3,
        [2.0] * 3,
    ]
    embeddings = [
        (i, vector, [0, 1, 0, 0, None][i % 5]) for i, vector in enumerate(vectors)
    ]
    embeddings += [
        (100 + i, vector, 0)
        for i, vector in enumerate(invalid_vectors + edge_case_vectors)
    ]
    return {
        "documents": [*documents, documents[5], (None, prose(500), None, "web", None)],
        "labels": labels,
        "pages": [
            *pages,
            pages[1],
            (None, urls[0], body),
            (-7, urls[0], "negative id"),
        ],
        "embeddings": [
            *embeddings,
            embeddings[0],
            (None, vectors[1], 1),
            (None, None, None),
        ],
    }


def write_tables(output_dir, tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            table(tables.get(name, []), schema), Path(output_dir) / f"{name}.parquet"
        )
    return str(output_dir)

"""Thread reconstruction for email and forum messages, based on quoted text.

Archives rarely record a reply's parent, but the reply quotes it with '>' markers. Quoted and
original passages are normalized so that line wrapping has no effect, then hashed and joined on the hash.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasshouse.llm.tasks import (
    Columns,
    rows_to_columns,
    as_rows,
    map_chunks,
    text_bytes,
)
from glasshouse.operators.graphs import find_roots
from glasshouse.operators.latest import latest_per_key, top_n_per_key
from glasshouse.operators.ordered import (
    forward_fill,
    with_window_columns,
    with_row_number,
)
from glasshouse.scratch import materialize

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)+ ?")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|schrieb|schreef|a écrit|escribió)\b[^\n]{0,100}:\s*$",
    re.IGNORECASE,
)
_SENTENCE_END = re.compile(r"(?<=[.!?])\s|\n\n")
_WORD = re.compile(r"\w+")

_PARSED_SCHEMA = """message_id long, sent long, author string, text string,
    passages array<struct<level: int, passage: long, words: int, level_words: int>>"""


def thread_messages(messages: DataFrame, min_quote_fraction: float = 0.5) -> DataFrame:
    """Group `messages` (message_id, sent_at, author, text) into conversations and strip quoted text.

    Returns one row per message: conversation_id (the root message's id), turn (1-based and
    chronological, so a reply always follows its parent), message_id, parent_id, quote_level,
    depth (distance from the root), author, and text (without quotes).

    A quoted passage is attributed to the latest earlier message that contains it unquoted. The parent is
    the message that accounts for the largest part of the outermost quote, and at least `min_quote_fraction`
    of it. If none qualifies, e.g. because the parent is missing from the archive, the next level is tried;
    `quote_level` records the level that matched.

    Messages are ordered by time and then id, with null times first. Null text is treated as empty, and a
    message with no matched quote starts a conversation. Rows with a null id are skipped, and duplicate ids
    keep their latest row. Ties between candidate parents go to the later message. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    normalized = messages.select(
        F.col("message_id").cast("long"),
        F.unix_micros(F.col("sent_at").cast("timestamp")).alias("sent"),
        F.make_valid_utf8(F.col("author").cast("string")).alias("author"),
        text_bytes(),
    ).filter(F.isnotnull("message_id"))
    deduplicated = latest_per_key(
        normalized, ["message_id"], ["sent", "author", "text"]
    )
    parsed = materialize(map_chunks(deduplicated, _parse_messages, _PARSED_SCHEMA))
    with_parents = parsed.select("message_id", "sent").join(
        _find_parents(parsed, min_quote_fraction).hint("merge"), "message_id", "left"
    )
    with_parents = materialize(with_parents)

    roots = find_roots(
        with_parents.select(
            F.col("message_id").alias("node"), F.col("parent_id").alias("parent")
        )
    )
    threads = roots.select(
        F.col("node").alias("message_id"),
        F.col("top").alias("conversation_id"),
        "depth",
    )
    threaded = materialize(with_parents.join(threads.hint("merge"), "message_id"))
    return (
        with_row_number(threaded, ["conversation_id"], ["sent", "message_id"], "turn")
        .join(parsed.select("message_id", "author", "text").hint("merge"), "message_id")
        .select(
            "conversation_id",
            "turn",
            "message_id",
            "parent_id",
            "quote_level",
            "depth",
            "author",
            "text",
        )
    )


def split_by_quote_level(text: str) -> dict[int, str]:
    """Return the text at each quote level with the markers removed. Level 0 is the unquoted text.

    An attribution line such as 'On Monday, Kim wrote:' is dropped if it precedes a deeper level.
    Non-adjacent blocks of the same level are joined with a blank line.
    """
    blocks: list[tuple[int, list[str]]] = []
    for line in text.replace("\r\n", "\n").split("\n"):
        quote_prefix = match[0] if (match := _QUOTE_MARKS.match(line)) else ""
        level, content = quote_prefix.count(">"), line[len(quote_prefix) :].rstrip()
        if blocks and (level == blocks[-1][0] or not content):
            blocks[-1][1].append(content)
        else:
            blocks.append((level, [content]))

    blocks_by_level = defaultdict(list)
    for (level, lines), (next_level, _) in zip(blocks, [*blocks[1:], (0, [])]):
        block = "\n".join(lines).strip("\n")
        body, _, last_line = block.rpartition("\n")
        if next_level > level and _ATTRIBUTION.search(last_line):
            block = body.rstrip("\n")
        if block:
            blocks_by_level[level].append(block)
    return {level: "\n\n".join(parts) for level, parts in blocks_by_level.items()}


def hash_passages(text: str) -> Counter[int]:
    """Hash the whole text and each sentence, and return the total word count per hash.

    Only words are hashed; case, Unicode normalization form, punctuation and line breaks are ignored.
    """
    sentences = [
        _WORD.findall(part)
        for part in _SENTENCE_END.split(unicodedata.normalize("NFKC", text).casefold())
    ]
    sentences = [words for words in sentences if words]
    if len(sentences) > 1:
        sentences.append([word for words in sentences for word in words])
    word_counts = Counter()
    for words in sentences:
        word_counts[
            xxhash.xxh3_64_intdigest(" ".join(words).encode()) - 2**63
        ] += len(words)
    return word_counts


def _parse_messages(batch: pa.RecordBatch) -> Columns:
    def iter_passages(levels: dict[int, str]) -> Iterator[tuple]:
        for level, text in levels.items():
            word_counts = hash_passages(text)
            level_words = max(word_counts.values(), default=0)
            yield from (
                (level, passage_hash, num_words, level_words)
                for passage_hash, num_words in word_counts.items()
            )

    parsed = (
        (metadata, split_by_quote_level(text.decode(errors="replace")))
        for *metadata, text in as_rows(batch)
    )
    return rows_to_columns(
        (*metadata, levels.get(0, ""), list(iter_passages(levels)))
        for metadata, levels in parsed
    )


def _find_parents(parsed: DataFrame, min_quote_fraction: float) -> DataFrame:
    """Return (message_id, parent_id, quote_level) for each message with an identifiable parent."""
    passages = materialize(parsed.select("message_id", "sent", F.inline("passages")))
    is_original = F.col("level") == 0
    # Use an as-of join so a passage written and quoted millions of times yields one row per quote, not all pairs.
    attributed = with_window_columns(
        passages,
        ["passage"],
        ["sent", "message_id", -F.col("level")],
        writer=forward_fill(F.when(is_original, F.struct("sent", "message_id"))),
    )
    candidates = (
        attributed.filter(~is_original & F.isnotnull("writer"))
        .groupBy("message_id", "level", "level_words", "writer")
        .agg(F.sum("words").alias("words"))
        .filter(F.col("words") >= min_quote_fraction * F.col("level_words"))
    )
    parents = top_n_per_key(
        candidates,
        ["message_id"],
        [F.col("level"), F.desc("words"), F.desc("writer")],
        1,
        "rank",
    )
    return parents.select(
        "message_id",
        F.col("writer.message_id").alias("parent_id"),
        F.col("level").alias("quote_level"),
    )

"""How the tokens of two vocabularies correspond, text by text and over a whole corpus.

Both vocabularies cut the same bytes. Where both have a token end, the text falls into groups that can be translated
on their own. Groups are found by divide and conquer: a shared end near the middle splits a stretch in two, and a stretch
without one is a group. Tokens whose bytes overlap are linked, and links are ranked by the documents that have them.

Documents are kept in blocks of bounded size. A pair of ids is counted once per block, and a block gets its pairs'
counts back, so not even a pair that every document has gathers many rows in one task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from candlelab.llm.encoding import byte_level_encoding, piece_encoder, read_tokenizer, tokenizer_file
from candlelab.llm.staging import stage

# A block of documents is closed once it has this many tokens of the second vocabulary.
BLOCK_TOKENS = 150_000
# Blocks in a stored file. A task that reads them holds a whole file's blocks in memory.
FILE_BLOCKS = 16
# So many ends around a stretch's middle are tried before all of them are looked at.
_NEAR_TRIES = 8

Tokens = tuple[np.ndarray, np.ndarray]


def byte_level_tokens(content: bytes) -> tuple[Callable[[str], Tokens], int]:
    """A function from a text to its tokens' ids and end bytes under a byte-level vocabulary, and the number of ids.

    Special tokens' strings are plain text, and every text is spelled out.
    """
    encoding = byte_level_encoding(content)
    lengths = np.zeros(encoding.n_vocab, np.int64)
    for token in encoding.token_byte_values():
        lengths[encoding.encode_single_token(token)] = len(token)

    def tokens(text: str) -> Tokens:
        ids = encoding.encode_to_numpy(text, disallowed_special=())
        return ids, np.cumsum(lengths[ids])

    return tokens, encoding.n_vocab


def piece_tokens(content: bytes) -> tuple[Callable[[str], Tokens | None], int]:
    """The same for a piece vocabulary, for texts that begin with the space that such models put there.

    No piece has a space after another character, so what stands between a space and the next one is encoded by itself.
    The function returns None for texts that the pieces do not spell out, such as those with the model's own sign for a space.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    spelled = [
        bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in enumerate(map(model.id_to_piece, range(model.vocab_size())))
    ]
    lengths = np.array(list(map(len, spelled)))
    word_ids, _ = piece_encoder(content)
    space = np.array([model.piece_to_id("▁")], "<u2").tobytes()
    after_space = re.compile(rb" ( *[^ ]*)")

    def tokens(text: str) -> Tokens | None:
        whole = text.encode()
        ids = np.frombuffer(b"".join([word_ids(w) if w else space for w in after_space.findall(whole)]), "<u2")
        return (ids, np.cumsum(lengths[ids])) if b"".join(map(spelled.__getitem__, ids.tolist())) == whole else None

    return tokens, len(spelled)


def shared_cuts(a: np.ndarray, b: np.ndarray, a_to: np.ndarray, b_to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side lie before the end of each group, in order.

    ``a`` and ``b`` are the end bytes of the tokens of several texts, one text after another; ``a_to`` and ``b_to`` count
    the tokens up to each text's end. All open stretches are bisected together, so a round halves every one of them.
    """
    groups = []
    a_from, b_from = np.append(0, a_to[:-1]), np.append(0, b_to[:-1])
    tries = np.zeros(len(a_to), np.int64)
    while len(a_to):
        last = a_to - 1
        middle = (a_from + last) >> 1
        # Ends are tried from the middle outwards: middle, middle + 1, middle - 1, and so on.
        at = middle + np.where(tries & 1, (tries + 1) >> 1, -(tries >> 1))
        whole = (last == a_from) | (b_to - b_from == 1) | (at < a_from)
        tried = np.flatnonzero(~whole & (at < last))
        ends = a[at[tried]]
        found, cut = np.zeros_like(at), np.zeros(len(at), bool)
        found[tried] = np.searchsorted(b, ends)
        cut[tried] = b[found[tried]] == ends
        for s in np.flatnonzero(~cut & ~whole & (tries == _NEAR_TRIES)):
            # Nothing near the middle: look at all ends of this stretch, and take the nearest.
            ends = a[a_from[s] : last[s]]
            places = np.searchsorted(b, ends)
            shared = np.flatnonzero(b[places] == ends)
            if len(shared):
                nearest = shared[np.argmin(np.abs(shared - (middle[s] - a_from[s])))]
                at[s], found[s], cut[s] = a_from[s] + nearest, places[nearest], True
            else:
                whole[s] = True
        groups.append((a_to[whole], b_to[whole]))
        again = ~cut & ~whole
        at, found = at[cut] + 1, found[cut] + 1
        a_from, a_to = np.concatenate([a_from[again], a_from[cut], at]), np.concatenate([a_to[again], at, a_to[cut]])
        b_from, b_to = np.concatenate([b_from[again], b_from[cut], found]), np.concatenate([b_to[again], found, b_to[cut]])
        tries = np.concatenate([tries[again] + 1, np.zeros(2 * len(at), np.int64)])
    a_cuts, b_cuts = (np.sort(np.concatenate(side)) for side in zip(*groups)) if groups else (a_to, b_to)
    return a_cuts, b_cuts


def id_endings(first_ids: int, second_ids: int) -> list[str]:
    """Each id as written within and at the end of its side of a group; those of the second vocabulary come last."""
    return [f"{i}{sign}" for n, signs in ((first_ids, ",|"), (second_ids, ",;")) for i in range(n) for sign in signs]


def align_block(texts: list[tuple[Tokens, Tokens]], endings: list[str], first_ids: int) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Groups per text as ``a1,a2|b1;a3|b2,b3``, their number, all pairs of tokens with bytes in common, and these pairs' number.

    A pair is ``a_id << 32 | b_id``. The ends of both sides cut a text into stretches, and each lies in exactly one pair.
    """
    if not texts:
        return [], *[np.empty(0, np.int64)] * 3
    size = np.cumsum([a[1][-1] for a, _ in texts])
    ids, ends, to = [], [], []
    for side in (0, 1):
        ids.append(np.concatenate([t[side][0] for t in texts]).astype(np.int64))
        ends.append(np.concatenate([t[side][1] + before for t, before in zip(texts, np.append(0, size[:-1]))]))
        to.append(np.cumsum([len(t[side][0]) for t in texts]))
    a_cuts, b_cuts = shared_cuts(*ends, *to)

    # A group's first side is written after all groups before it, its second side after its first.
    order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    codes = [2 * ids[0], 2 * (first_ids + ids[1])]
    codes[0][a_cuts - 1] += 1
    codes[1][b_cuts - 1] += 1
    order[np.arange(len(ids[0])) + np.repeat(np.append(0, b_cuts[:-1]), np.diff(a_cuts, prepend=0))] = codes[0]
    order[np.arange(len(ids[1])) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))] = codes[1]
    written, text_ends = list(map(endings.__getitem__, order.tolist())), (to[0] + to[1]).tolist()
    groups = ["".join(written[lo:hi])[:-1] for lo, hi in zip([0, *text_ends], text_ends)]

    # Places of both sides' ends in their common order; each place is a stretch, and so a link.
    before = np.searchsorted(ends[0], ends[1])
    own = ends[0][before] != ends[1]
    first_end, second_end = np.ones(len(ids[0]) + own.sum(), bool), np.zeros(len(ids[0]) + own.sum(), bool)
    places = before + np.cumsum(own) - own
    second_end[places] = True
    first_end[places[own]] = False
    left, right = (i[np.cumsum(is_end) - is_end] for i, is_end in zip(ids, (first_end, second_end)))
    return groups, np.diff(np.searchsorted(a_cuts, to[0]) + 1, prepend=0), left << 32 | right, np.diff(places[to[1] - 1] + 1, prepend=0)


def align_texts(docs: DataFrame, first: str, second: str, with_groups: bool) -> DataFrame:
    """Blocks of aligned documents: ``block, docs, pairs, holders``.

    ``docs`` lists the documents, with their links as places in ``pairs``. ``holders`` tells how many of them have a pair.
    """
    spark = docs.sparkSession
    contents = spark.sparkContext.broadcast((read_tokenizer(first), read_tokenizer(second)))
    id_type = docs.schema["doc_id"].dataType
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "groups", "links"]
    types = [to_arrow_type(id_type), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())]
    item = pa.struct(list(zip(names, types)))
    out = pa.schema([("block", pa.int64()), ("docs", pa.list_(item)), ("pairs", pa.list_(pa.int64())), ("holders", pa.list_(pa.int64()))])

    def as_row(block: int, ids: list, aligned: list[tuple[Tokens, Tokens] | None], *vocabulary) -> pa.RecordBatch:
        known = [i for i, t in enumerate(aligned) if t]
        groups, n_groups, links, n_links = align_block([aligned[i] for i in known], *vocabulary)
        pairs, places = np.unique(links, return_inverse=True)
        owners = np.repeat(np.arange(len(known)), n_links)
        holders = np.bincount(np.unique(owners * len(pairs) + places) % max(len(pairs), 1), minlength=len(pairs))

        def spread(values, none) -> list:
            column = [none] * len(ids)
            for i, v in zip(known, values):
                column[i] = v
            return column

        written = spread(groups, "")
        columns = [
            ids, spread((len(aligned[i][0][0]) for i in known), 0), spread((len(aligned[i][1][0]) for i in known), 0), spread(n_groups.tolist(), 0),
            [g and hashlib.sha256(g.encode()).hexdigest() for g in written], written if with_groups else [None] * len(ids),
        ]
        offsets = pa.array(np.append(0, np.cumsum(spread(n_links.tolist(), 0))), pa.int32())
        arrays = [pa.array(c, t) for c, t in zip(columns, types)] + [pa.ListArray.from_arrays(offsets, pa.array(places, pa.int32()))]
        listed = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.StructArray.from_arrays(arrays, fields=list(item)))
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), listed, pa.array([pairs], out[2].type), pa.array([holders], out[3].type)], schema=out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (a_tokens, first_ids), (b_tokens, second_ids) = byte_level_tokens(contents.value[0]), piece_tokens(contents.value[1])
        vocabulary = (id_endings(first_ids, second_ids), first_ids)
        block, ids, aligned, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                b = b_tokens(" " + text) if text else None
                ids.append(doc_id)
                aligned.append((a_tokens(" " + text), b) if b else None)
                # A text without tokens counts as well, so that a block's number of documents is bounded too.
                held += 10 + (len(b[0]) if b else 0)
                if held >= BLOCK_TOKENS:
                    yield as_row(block, ids, aligned, *vocabulary)
                    block, ids, aligned, held = block + 1, [], [], 0
        if ids:
            yield as_row(block, ids, aligned, *vocabulary)

    item_schema = f"struct<doc_id:{id_type.simpleString()},n_a:bigint,n_b:bigint,n_groups:bigint,groups_sha256:string,groups:string,links:array<int>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"block long, docs array<{item_schema}>, pairs array<bigint>, holders array<bigint>")


def count_pairs(blocks: DataFrame) -> DataFrame:
    """``pair, n_docs, is_top``: the documents that have each pair, and whether no other pair of its first id has more."""
    pairs = blocks.select(F.explode(F.arrays_zip("pairs", "holders")).alias("p")).groupBy("p.pairs").agg(F.sum("p.holders").alias("n_docs"))
    # A first id has at most as many pairs as the second vocabulary has ids.
    of_first = Window.partitionBy(F.shiftright("pairs", 32))
    return pairs.select(F.col("pairs").alias("pair"), "n_docs", (F.col("n_docs") == F.max("n_docs").over(of_first)).alias("is_top"))


def align_tokenizers(docs: DataFrame, first: str, second: str, with_groups: bool = False) -> DataFrame:
    """Align the tokens of two vocabularies in every row of ``docs`` (``doc_id``, ``text``).

    ``first`` is the path of a byte-level ``tokenizers`` file, ``second`` that of a ``sentencepiece`` model; both encode the
    text after a space. Returns ``doc_id, n_a, n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of overlapping tokens),
    ``n_best`` (links that no other link of their first id beats in documents), ``count_sum`` (documents that have a
    link, summed over links), ``groups_sha256``, and with ``with_groups`` also ``groups``, written ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that the pieces cannot spell out, have no tokens: their numbers are 0 and the
    strings empty. Repeated rows are aligned and counted each, extra columns are ignored, and an empty table gives no rows.
    """
    blocks = stage(align_texts(docs, first, second, with_groups), "aligned-texts", FILE_BLOCKS)
    counts = stage(count_pairs(blocks), "pair-counts")
    entries = blocks.select("block", F.explode("pairs").alias("pair")).join(counts, "pair")
    ranked = entries.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pair", "n_docs", F.col("is_top").cast("long").alias("top")))).alias("ranked"))
    # A block's pairs are in ascending order, so places in ``pairs`` are places in ``ranked``.
    joined = blocks.join(ranked, "block", "left").select("docs", F.col("ranked.n_docs").alias("n_docs"), F.col("ranked.top").alias("top"))

    def total(links, values: str):
        return F.aggregate(links, F.lit(0).cast("long"), lambda done, place: done + F.get(F.col(values), place))

    kept = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"] + ["groups"] * with_groups
    summed = F.transform("docs", lambda d: F.struct(
        *[d[c].alias(c) for c in kept], F.size(d["links"]).cast("long").alias("n_links"),
        total(d["links"], "top").alias("n_best"), total(d["links"], "n_docs").alias("count_sum"),
    ))
    order = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"] + ["groups"] * with_groups
    return joined.select(F.explode(summed).alias("d")).select(*[f"d.{c}" for c in order])


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align a byte-level vocabulary with a piece vocabulary in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))

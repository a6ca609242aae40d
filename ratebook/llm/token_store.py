"""Store a corpus as a single stream of token ids in Simple-8b files.

A store is a folder of ``.s8b`` shards and a Parquet ``manifest`` that lists each shard's name and
its offset in the stream. A shard is a sequence of frames, each holding complete documents::

    "S8BIDS01"  n_documents  n_block_offsets  n_words  n_escapes
    doc_ids  id_is_null  document ends  block offsets  words  escapes
    CRC-32 of the line above

Every number is a little-endian 64-bit integer. Each task attempt writes to unique file names
and Spark commits the manifest, so a shard orphaned by a lost executor is never read.
"""

import itertools
import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8, sha2, spark_partition_id, unhex
from tokenizers import Tokenizer

from ratebook.llm import simple8b
from ratebook.llm.tasks import (
    MEGABYTE,
    WorkerCache,
    estimate_num_partitions,
    select_id_and_text,
    rebatch,
)
from ratebook.llm.words import WordCache, Words, to_binary_array
from ratebook.sources.files import Location
from ratebook.sources.landing import resolve_file_system

_MAGIC = b"S8BIDS01"
_HEADER = "<8s4q"
_HEADER_SIZE = struct.calcsize(_HEADER)
_MANIFEST_SCHEMA = "name string, start long, n_ids long"

_TEXT_BYTES_PER_FRAME = 2 * MEGABYTE
_DOCUMENTS_PER_TASK = 50_000
_SHARDS_PER_TASK = 2
_WORDS_PER_CALL = 256

# Inserted between words so that many can be encoded in a single tokenizer call.
_WORD_SEPARATOR = "~"


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    frames_per_shard: int = 128,
) -> None:
    """Tokenize each full text with a ``tokenizers`` file, append ``end_id`` and write the ids.

    Documents are sorted by ascending id, nulls first, with ties broken by the SHA-256 of the
    text. Duplicate rows are kept. A null or empty text is stored as just the end id, and empty
    input produces an empty store. Other columns are ignored. Raises ``FileExistsError`` if the
    folder already contains a store.
    """
    spark = docs.sparkSession
    store = Location(spark, folder)
    if (store / "manifest").exists():
        raise FileExistsError(store.uri)
    store.make_folder()
    store_uri = store.uri
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = WorkerCache(spark, lambda: TextEncoder(tokenizer_json))

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_file_system(store_uri)
        partition_id = TaskContext.get().partitionId()
        indexed_batches = enumerate(rebatch(batches, "text", _TEXT_BYTES_PER_FRAME))
        for shard_idx, frames in itertools.groupby(
            indexed_batches, lambda item: item[0] // frames_per_shard
        ):
            name = f"{partition_id:06}-{shard_idx:04}-{uuid.uuid4().hex}.s8b"
            n_ids = 0
            with fs.open_output_stream(f"{root}/{name}") as shard:
                for _, batch in frames:
                    encoded = encoder.get().encode(batch["text"])
                    ends = encoded.offsets.to_numpy()[1:]
                    ids = np.insert(encoded.values.to_numpy(), ends, end_id)
                    shard.write(
                        _encode_frame(
                            batch["doc_id"], ids, ends + np.arange(1, len(ends) + 1)
                        )
                    )
                    n_ids += len(ids)
            sort_key = partition_id << 32 | shard_idx
            yield pa.record_batch(
                {"name": [name], "place": [sort_key], "n_ids": [n_ids]}
            )

    # These keys let range partitioning split rows with the same id, and even exact duplicates.
    tie_breakers = {"digest": unhex(sha2("text", 256)), "origin": spark_partition_id()}
    n_partitions = estimate_num_partitions(spark, docs.count(), _DOCUMENTS_PER_TASK)
    shards = (
        select_id_and_text(docs, id_col, text_col)
        .withColumns(tie_breakers)
        .repartitionByRange(n_partitions, "doc_id", *tie_breakers)
        .sortWithinPartitions("doc_id", "digest")
        .select("doc_id", make_valid_utf8("text").alias("text"))
        .mapInArrow(write_shards, "name string, place long, n_ids long")
    )
    # This unpartitioned window runs in one task, but a petabyte is only a few million shards.
    start_expr = "sum(n_ids) OVER (ORDER BY place) - n_ids AS start"
    shards.selectExpr("name", start_expr, "n_ids").write.parquet(
        f"{store_uri}/manifest"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, its ``start`` offset in the token stream, and its ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, the layout a training
    loop memory-maps. A corrupt or truncated shard raises an error.
    """
    store_uri = Location(spark, folder).uri

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_file_system(store_uri)
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            start = entry["start"]
            with fs.open_input_file(f"{root}/{entry['name']}") as shard:
                for doc_ids, offsets, packed in _read_frames(shard, entry["name"]):
                    ids = packed.unpack(0, offsets[-1]).astype("<u4")
                    columns = (
                        doc_ids,
                        start + offsets[:-1],
                        to_binary_array(ids, offsets).cast("binary"),
                    )
                    yield pa.record_batch(list(columns), ["doc_id", "start", "ids"])
                    start += len(ids)
            if start != entry["start"] + entry["n_ids"]:
                raise ValueError(f"shard {entry['name']} is damaged: ids are missing")

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{store_uri}/manifest")
    n_partitions = estimate_num_partitions(spark, manifest.count(), _SHARDS_PER_TASK)
    shards = manifest.repartition(n_partitions)
    return shards.mapInArrow(read_shards, "doc_id long, start long, ids binary")


class TextEncoder:
    """Encodes batches of texts with the ``tokenizers`` library, without adding special tokens.

    If the tokenizer drops whitespace and encodes words independently, a text's ids are the
    concatenation of its words' ids, so each distinct word is tokenized only once.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(json.loads(tokenizer_json))
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return pa.array(self._ids(texts.to_pylist()), pa.list_(pa.int32()))
        words = Words.split(texts)
        return words.expand(self._memo(words.distinct()))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        sep_ids = self._ids([_WORD_SEPARATOR])[0]
        packed = []
        for batch in itertools.batched(words, _WORDS_PER_CALL):
            ids = np.array(
                self._ids([f" {_WORD_SEPARATOR} ".encode().join(batch).decode()])[0],
                np.int32,
            )
            sep_positions = (
                np.flatnonzero(ids == sep_ids[0]).tolist() if len(sep_ids) == 1 else []
            )
            if len(sep_positions) == len(batch) - 1:
                id_bytes, bounds = ids.tobytes(), itertools.pairwise(
                    [-1, *sep_positions, len(ids)]
                )
                packed += [
                    id_bytes[4 * prev_sep + 4 : 4 * next_sep]
                    for prev_sep, next_sep in bounds
                ]
            else:
                ids_per_word = self._ids([word.decode() for word in batch])
                packed += [np.array(ids, np.int32).tobytes() for ids in ids_per_word]
        return packed


def _encodes_words_independently(config: dict) -> bool:
    """Return whether every step of the tokenizer is known never to operate across whitespace."""
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    per_word_types = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    # Contractions, runs of letters, single digits and runs of other non-whitespace characters.
    word_pattern = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    splitters = [
        {
            "type": "Split",
            "pattern": {"Regex": word_pattern},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "Whitespace"},
        {"type": "WhitespaceSplit"},
    ]

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return config[stage].get(steps_key, [config[stage]]) if config[stage] else []

    first_step, *other_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    normalisers = get_steps("normalizer", "normalizers")
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        first_step in splitters
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in other_steps
        )
        and all(
            step["type"] in per_word_types or step == collapse_whitespace
            for step in normalisers
        )
        and all([token] == token.split() for token in added_tokens)
        and not config["model"].get("dropout")
    )


def _encode_frame(doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray) -> bytes:
    packed = simple8b.pack(ids)
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    packed_sections = [packed.block_offsets, packed.words, packed.escapes]
    sections = [doc_ids.fill_null(0).to_numpy(), is_null, ends, *packed_sections]
    body = b"".join(section.astype("<u8").tobytes() for section in sections)
    header = struct.pack(_HEADER, _MAGIC, len(doc_ids), *map(len, packed_sections))
    return header + body + zlib.crc32(body).to_bytes(8, "little")


def _read_frames(
    shard: pa.NativeFile, name: str
) -> Iterator[tuple[pa.Array, np.ndarray, simple8b.PackedValues]]:
    while header := shard.read(_HEADER_SIZE):
        if len(header) < _HEADER_SIZE or not header.startswith(_MAGIC):
            raise ValueError(f"shard {name} is damaged: a frame has no header")
        _, n_docs, *packed_sizes = struct.unpack(_HEADER, header)
        sizes = [n_docs, n_docs, n_docs, *packed_sizes]
        body = shard.read(min(8 * sum(sizes), shard.size()))
        if shard.read(8) != zlib.crc32(body).to_bytes(8, "little"):
            raise ValueError(f"shard {name} is damaged: a frame fails its checksum")
        sections = np.split(np.frombuffer(body, "<i8"), np.cumsum(sizes[:-1]))
        doc_ids, is_null, ends, block_offsets, words, escapes = sections
        packed = simple8b.PackedValues(
            words.view("<u8"), block_offsets, escapes.view("<u8")
        )
        yield pa.array(doc_ids, mask=is_null != 0), np.concatenate([[0], ends]), packed

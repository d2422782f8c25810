"""Token ids of a corpus as flat binary files for memory-mapped training input.

``tokens-N.bin`` holds the ids of whole documents one after another, as
little-endian unsigned integers of 2 bytes, or 4 for vocabularies beyond 65,536
ids.  ``tokens-N.idx`` holds two 64-bit integers per document: its id and the
position of its first token in the file.  The manifest gives the position of
each file's first token in the whole corpus, the prefix sum of the files before.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendbook.llm.shared_files import commit, open_folder, spread_files
from lendbook.llm.stored import stored
from lendbook.llm.text_arrays import release_memory
from lendbook.llm.word_cache import WordCache

_PART_TEXT = 4 << 20  # text encoded at a time
_TOGETHER = 4096  # words that the tokenizer sees as one text


def id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def _encoder(tokenizer_json: str) -> tuple[WordCache, np.dtype]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    kind = id_type(tokenizer.get_vocab_size())
    opens = np.zeros(tokenizer.get_vocab_size(), bool)  # ids that begin with a space
    opens[[number for piece, number in tokenizer.get_vocab().items() if piece.startswith("Ġ")]] = True

    def ids(texts: Sequence[str]) -> list[np.ndarray]:
        return [np.array(e.ids, kind) for e in tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]

    def encode(words: Sequence[str]) -> list[bytes]:
        # Words with one space, in front, are encoded many at once: each begins at the next such id.
        packed = [b""] * len(words)
        single = [k for k, word in enumerate(words) if word and word.rfind(" ") != 0]
        for k, found in zip(single, ids([words[k] for k in single])):
            packed[k] = found.tobytes()
        spaced = [k for k, word in enumerate(words) if word and word.rfind(" ") == 0]
        for low in range(0, len(spaced), _TOGETHER):
            some = spaced[low:low + _TOGETHER]
            found = ids(["".join([words[k] for k in some])])[0]
            cuts = np.append(np.flatnonzero(opens[found]), len(found)) * kind.itemsize
            joined = found.tobytes()
            for k, a, b in zip(some, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                packed[k] = joined[a:b]
        return packed

    return WordCache(encode), kind


_encoders: dict[int, tuple[WordCache, np.dtype]] = {}


def shared_encoder(tokenizer_json: str) -> tuple[WordCache, np.dtype]:
    """One encoder per Python worker, as workers outlive tasks."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders[key] = _encoder(tokenizer_json)
    return _encoders[key]


def _writer(folder: str, tokenizer_json: str, end_id: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        storage, path = open_folder(folder)
        cache, kind = shared_encoder(tokenizer_json)
        task = TaskContext.get()
        part = task.partitionId()
        temporary = f"_temporary/{part:05d}-{task.taskAttemptId()}"
        end = b"" if end_id is None else np.array([end_id], kind).tobytes()
        index, tokens, out = [], 0, None
        for batch in batches:
            if out is None and batch.num_rows:
                out = storage.open_output_stream(f"{path}/{temporary}.bin")
            ids, texts = batch.column(0).fill_null(-1).to_numpy(), batch.column(1)
            low = 0
            while low < batch.num_rows:
                some, size, high = [], 0, low
                while high < batch.num_rows and (not some or size < _PART_TEXT):
                    some.append(texts[high].as_py() or "")
                    size += len(some[-1])
                    high += 1
                packed = [p + end for p in cache.texts(some)]
                out.write(b"".join(packed))
                counts = np.array([len(p) for p in packed], np.int64) // kind.itemsize
                index.append(np.stack([ids[low:high], tokens + np.cumsum(counts) - counts], axis=1))
                tokens += int(counts.sum())
                low = high
        if out is None:
            return
        out.close()
        with storage.open_output_stream(f"{path}/{temporary}.idx") as stream:
            stream.write(np.concatenate(index).astype("<i8").tobytes())
        for ending in ("bin", "idx"):
            yield pa.RecordBatch.from_pylist([{
                "part": part, "kind": ending, "temporary": f"{temporary}.{ending}",
                "name": f"tokens-{part:05d}.{ending}", "tokens": tokens, "width": kind.itemsize}])

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and write the ids to the new ``folder``, in order of ``id_col``.

    ``tokenizer_json`` is the content of a byte-level BPE file of the tokenizers
    library, whose words begin at spaces.  Names of its special tokens inside a
    text become those tokens.  ``end_id`` is appended to each document.  A null
    text is empty, a null id is written as -1 and sorts first, documents with
    one id go by text, and repeated rows are repeated documents.  Returns the manifest:
    ``name``, ``start`` (position of the file's first token in the corpus),
    ``tokens`` and ``width`` (bytes per id).
    """
    storage, path = open_folder(folder)
    storage.create_dir(f"{path}/_temporary", recursive=True)
    ranged = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
              .repartitionByRange("id").sortWithinPartitions("id", "text"))
    written = stored(ranged.mapInArrow(
        _writer(folder, tokenizer_json, end_id),
        "part long, kind string, temporary string, name string, tokens long, width long"), "token-manifest")
    commit(folder, written)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    manifest = written.where("kind = 'bin'").select(
        "name", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "tokens", "width")
    manifest.coalesce(1).write.json(f"{folder}/manifest")
    return manifest


def read_documents(folder: str, manifest: DataFrame) -> DataFrame:
    """Document id, position in the corpus, number of tokens and checksum of the
    ids (crc32 over 4-byte little-endian integers), read back from the files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                name = f"{path}/{row['name']}"
                with storage.open_input_file(name.removesuffix("bin") + "idx") as stream:
                    index = np.frombuffer(stream.read(), "<i8").reshape(-1, 2)
                if storage.type_name == "local":
                    ids = np.memmap(name, f"<u{row['width']}", "r") if row["tokens"] else np.zeros(0, "<u2")
                else:
                    with storage.open_input_file(name) as stream:
                        ids = np.frombuffer(stream.read_buffer(), f"<u{row['width']}")
                cuts = np.append(index[:, 1], row["tokens"])
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(index[:, 0]), pa.array(index[:, 1] + row["start"]), pa.array(np.diff(cuts)),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return spread_files(manifest).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")

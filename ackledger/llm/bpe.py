"""Byte-pair encoding (BPE) and decoding of documents with a tokenization automaton. Requires no shuffle."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ackledger.llm.arrays import flatten_lists, lengths_to_offsets, slice_by_bytes
from ackledger.llm.token_automaton import TokenAutomaton, compile_merges

_SLICE_BYTES = 12 * 1024 * 1024
_CHUNKS_PER_BATCH = 30_000

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Outside the Latin blocks, letter categories, case mapping and composition vary between Unicode versions.
_VERSION_DEPENDENT = re.compile(r"[^\x00-ɏ]")


@dataclass(frozen=True)
class WordTokenizer:
    """A lowercasing BPE tokenizer that uses end-of-word markers and drops whitespace. Create with `load_tokenizer`.

    The automaton's alphabet is the 256 byte values plus their 256 end-of-word variants. ``ids`` maps automaton tokens
    to vocabulary ids, and ``labels`` maps vocabulary ids to token strings.
    """

    automaton: TokenAutomaton
    ids: np.ndarray
    labels: pa.Array
    special_ids: dict[str, int]
    word_pattern: str

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids. Each distinct whitespace-delimited chunk is tokenized once per slice."""
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for text_slice in slice_by_bytes(texts, _SLICE_BYTES):
            spaced_texts = texts[text_slice].fill_null("")
            for special_token in self.special_ids:
                spaced_texts = pc.replace_substring(
                    spaced_texts, special_token, f" {special_token} "
                )
            chunk_lists = pc.ascii_split_whitespace(spaced_texts)
            chunks = chunk_lists.flatten().dictionary_encode()
            batch_starts = range(0, len(chunks.dictionary), _CHUNKS_PER_BATCH)
            encoded_dictionary = pa.concat_arrays(
                [
                    self._encode_chunks(
                        chunks.dictionary.slice(start, _CHUNKS_PER_BATCH)
                    )
                    for start in batch_starts
                ]
            )
            chunk_ids = encoded_dictionary.take(chunks.indices)
            encoded.append(
                pa.ListArray.from_arrays(
                    chunk_ids.offsets.take(chunk_lists.offsets), chunk_ids.values
                )
            )
        return pa.concat_arrays(encoded)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to space-separated token strings. Null and unknown ids are skipped."""
        ids, lengths = flatten_lists(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self.labels))
        offsets = lengths_to_offsets(in_vocab)[lengths_to_offsets(lengths)]
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.labels.take(ids[in_vocab].astype(np.int32))
            ),
            " ",
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        words = list(
            map(
                _build_word_splitter(self.word_pattern),
                chunks.to_numpy(zero_copy_only=False),
            )
        )
        word_bytes = list(map(str.encode, chain.from_iterable(words)))
        lengths = np.fromiter(map(len, word_bytes), np.int64)
        symbols = np.frombuffer(b"".join(word_bytes), np.uint8).astype(np.int64)
        symbols[np.cumsum(lengths) - 1] += 256
        tokens, counts = self.automaton.encode(symbols, lengths)
        encoded = pa.ListArray.from_arrays(
            lengths_to_offsets(counts)[lengths_to_offsets(list(map(len, words)))],
            self.ids[tokens],
        )

        special_id_lists = pa.array(
            [[token_id] for token_id in self.special_ids.values()], encoded.type
        )
        special_idx = pc.index_in(chunks, pa.array(list(self.special_ids), chunks.type))
        return (
            encoded
            if special_idx.null_count == len(chunks)
            else pc.coalesce(special_id_lists.take(special_idx), encoded)
        )


@cache
def load_tokenizer(path: str) -> WordTokenizer:
    """Load and compile a ``tokenizers`` JSON file. The file does not need to be accessible to executors.

    The ``tokenizers`` library is only used to normalise and split text outside the Latin blocks with its Unicode
    tables, never to apply merges.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    if (
        not model.get("end_of_word_suffix")
        or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
    ):
        raise ValueError(
            f"{path} is not a lower-casing byte-pair tokenizer with word ends"
        )
    base_tokens = [
        char + suffix
        for suffix in ("", model["end_of_word_suffix"])
        for char in _byte_level_alphabet()
    ]
    token_to_index = {token: index for index, token in enumerate(base_tokens)}
    merges = []
    for left, right in model["merges"]:
        if (
            left not in token_to_index
            or right not in token_to_index
            or left + right in token_to_index
        ):
            raise ValueError(
                f"the merge of {left!r} and {right!r} does not make a new token from two earlier ones"
            )
        merges.append((token_to_index[left], token_to_index[right]))
        token_to_index[left + right] = len(token_to_index)

    special_ids = {
        added_token["content"]: added_token["id"]
        for added_token in config["added_tokens"]
    }
    vocabulary = model["vocab"] | special_ids
    return WordTokenizer(
        automaton=compile_merges(len(base_tokens), merges),
        ids=np.array([vocabulary[token] for token in token_to_index], np.int32),
        labels=pa.array(sorted(vocabulary, key=vocabulary.get)),
        special_ids=special_ids,
        word_pattern=config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
    )


def encode_documents(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Add or replace ``token_ids``, the encoding of ``text`` without truncation, padding or inserted special tokens.

    Null and empty texts yield an empty array. Rows are encoded independently, so duplicates are preserved and empty
    input yields empty output.
    """

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts)

    return docs.withColumn("token_ids", encode_udf("text"))


def decode_documents(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Add or replace ``decoded``, the token strings for ``token_ids``. Rows without ids yield an empty string."""

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists)

    return docs.withColumn("decoded", decode_udf("token_ids"))


def _build_word_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Build a function that normalises a chunk of text and splits it into words."""
    find_words = regex.compile(pattern).findall
    normalizer = tokenizers.normalizers.Sequence(
        [tokenizers.normalizers.NFC(), tokenizers.normalizers.Lowercase()]
    )
    splitter = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(pattern), "removed", invert=True
    )

    def split_words(chunk: str) -> list[str]:
        if _VERSION_DEPENDENT.search(chunk):
            return [
                word
                for word, _ in splitter.pre_tokenize_str(
                    normalizer.normalize_str(chunk)
                )
            ]
        lowercased = chunk.lower()
        return [lowercased] if lowercased.isalpha() else find_words(lowercased)

    return split_words


def _byte_level_alphabet() -> list[str]:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from 256 up."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]

"""Token ids of whole texts from a public tokenizer file, cut into pieces.

The tokenizer never joins characters across white space, so a text's ids are those of its
words in a row. Tasks remember the ids of the words they have met, which spares most of the
tokenizer's work on long corpora.
"""

from __future__ import annotations

import os
import zlib

import pandas as pd
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from engagement.llm.text_pass import text_pass

TOKENIZER_FILE = "word_bpe_49k.json"
#: Ends every document.
END_ID = 1
#: Words, and runs of letters in them, that a worker remembers before it starts anew.
_REMEMBERED = 400_000
#: How the tokenizer splits lower-cased text: contractions, letters, single digits, others.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words of these characters have one lower-case and one composed form everywhere.
_PLAIN = regex.compile(r"[!-~¡-įı-ž]*")
_SPECIAL = "<|"


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(rest)}


class WordTokenizer:
    """Ids of texts as little-endian unsigned 32-bit values."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.words: dict[bytes, bytes] = {}
        self.runs: dict[str, bytes] = {}

    def _run(self, run: str) -> bytes:
        found = self.runs.get(run)
        if found is None:
            mapped = "".join(self.letters[b] for b in run.encode())
            found = self.runs[run] = b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(mapped))
        return found

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "surrogatepass")
        if _PLAIN.fullmatch(text) and _SPECIAL not in text:
            return b"".join(map(self._run, _SPLIT.findall(text.lower())))
        return b"".join(i.to_bytes(4, "little") for i in self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __call__(self, text: bytes) -> bytes:
        words = text.split()
        known = self.words
        if len(known) > _REMEMBERED:
            known.clear()
        if len(self.runs) > _REMEMBERED:
            self.runs.clear()
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each Python worker, kept from task to task."""
    key = zlib.crc32(definition.encode())
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = WordTokenizer(definition)
    return _TOKENIZERS[key]


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer's file as text; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def token_pieces(docs: DataFrame, definition: str, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each text's ids and ``END_ID``, cut into
    pieces of at most ``capacity``. Null texts are empty and give one piece with the end."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end, step = END_ID.to_bytes(4, "little"), 4 * capacity

    def pieces(batches):
        tokenize = _tokenizer(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokenize(text.encode() if isinstance(text, str) else b"") + end
                for k, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return text_pass(
        docs.select("doc_id", "text"), pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )

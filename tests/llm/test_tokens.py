"""Token ids equal the tokenizers library's, through the lexicon, the files and back."""

import os
import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from remodel.llm import bpe, lexicon, textbuf, tokenfiles

# made up for the test: blanks, contractions, special tokens, several scripts
ODD = ["", "a", "  ", "it's 'sabc don't 'll  're \n's x''s 's", "hello  world\n\n foo  bar　 baz",
       "x<|endoftext|>y <|endoftext|>", "<|startoftext|> A", "Σ ΑΣ İstanbul", "é café", "12 5.7 ½ ²",
       "a" * 3000, "\t \r\n x\u0085y\x1cz", "\U0001F600 漢字", "\x00x", "aaaaaaa   b "]


def _texts():
    rng = random.Random(1)
    alphabet = [*"ab's'tlre  \n\t.,!12é字ÀΣ 🙂<|>", "<|endoftext|>", "'ll"]
    return ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(800)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(tokenizers_dir, name):
    path, texts = os.path.join(tokenizers_dir, name), _texts()
    pairs, library = bpe.load(path), Tokenizer.from_file(path)
    words = lexicon.compile_lexicon([b" b", b"ab", b"a", b" the", b"b"], pairs)
    file = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"lexicon-{os.getpid()}-{name}")
    with open(file, "wb") as f:
        f.write(words)
    for lookup in (None, lexicon.Lexicon(file).find):
        got = []
        for s in textbuf.text_slices(pa.array(texts)):
            ids, edges = pairs.encode(s, lookup)
            got += [ids[edges[k]:edges[k + 1]].tolist() for k in range(len(s))]
        assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_with_colliding_sums_get_their_own_ids(tokenizers_dir, name):
    path = os.path.join(tokenizers_dir, name)
    bits = [bin(k).count("1") % 2 for k in range(2048)]
    texts = ["".join(two[b] for b in bits) for two in ("ab", "ba")]
    ids, edges = bpe.load(path).encode(next(textbuf.text_slices(pa.array([" ".join(texts)]))))
    assert ids.tolist() == Tokenizer.from_file(path).encode(" ".join(texts), add_special_tokens=False).ids


def test_equal_hashes_do_not_make_words_equal(monkeypatch):
    monkeypatch.setattr(textbuf, "span_hashes", lambda sums, starts, ends: np.zeros(len(starts), np.uint64))
    data = np.frombuffer(b"ab cd ab  cde", np.uint8)
    starts, ends = np.array([0, 3, 6, 9, 10]), np.array([2, 5, 8, 9, 13])
    code, place = textbuf.distinct_spans(data, starts, ends)
    assert sorted(place.tolist()) == [0, 1, 3, 4] and place[code].tolist() == [0, 1, 0, 3, 4]


def test_character_table_takes_little_memory():
    program = ("import resource; from remodel.llm import bpe; size = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss;"
               "before = size(); bpe.char_classes(); print((size() - before) // 1024)")
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    grown = subprocess.run([sys.executable, "-c", program], capture_output=True, check=True, text=True, cwd=root)
    assert int(grown.stdout) < 80  # MB


def test_round_trip_with_nulls_and_extra_columns(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    rows = [(k, t, "old") for k, t in enumerate(_texts()[:100])] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    back = lexicon.decode_documents(lexicon.encode_documents(docs, path, words=50), path).collect()
    assert len(back) == len(rows)
    assert all(r.decoded == (r.text or "") for r in back)
    assert lexicon.encode_documents(docs.limit(0), path).count() == 0


def test_token_files_hold_every_document_in_order(spark, tokenizers_dir, scratch):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    texts = dict(enumerate(_texts()[:60])) | {99: None}
    docs = spark.createDataFrame([(k, t) for k, t in reversed(texts.items())], "doc_id long, text string")
    tokenfiles.write_token_files(docs.repartition(5), path, f"{scratch}/all", 1)
    library, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in tokenfiles.read_token_files(spark, f"{scratch}/all").collect()}
    for k, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got[k].start, np.frombuffer(got[k].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    some = tokenfiles.read_token_files(spark, f"{scratch}/all", [3, 99]).collect()
    assert {r.doc_id: r.ids for r in some} == {3: got[3].ids, 99: got[99].ids}


def test_damaged_frame_is_refused(scratch):
    from pyarrow import fs
    path = f"{scratch}/one.bin"
    with open(path, "wb") as f:
        writer = tokenfiles.TokenFileWriter(f)
        writer.add(7, np.arange(50))
        writer.entries[0] = (*writer.entries[0][:2], 0)
        writer.finish()
    with pytest.raises(ValueError):
        list(tokenfiles.read_token_file(fs.LocalFileSystem().open_input_file(path)))


def test_frequent_words_are_the_most_frequent(spark):
    counts = {f"w{k}".encode(): 1 + k * k % 97 for k in range(300)}
    table = spark.createDataFrame([(bytearray(w), n) for w, n in counts.items()], "word binary, n long")
    best = sorted((w for w, n in counts.items() if n > 1), key=lambda w: (-counts[w], w))
    for words in (1, 40, 1000):
        assert [bytes(r.word) for r in lexicon.frequent_words(table, words).collect()] == best[:words]
    long = spark.createDataFrame([(bytearray(b"x" * 101), 9), (bytearray(b"x" * 100), 2)], table.schema)
    assert [len(r.word) for r in lexicon.frequent_words(long, 5).collect()] == [100]

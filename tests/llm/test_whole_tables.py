"""Functions that read a documents table and return digests, each against plain Python over the same rows.

All texts, labels, addresses and card numbers below are made up for the tests.
"""

import os
import random
import re
import struct
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from ledgerlens.llm import packing, private_data, quality_rules, repeated_text, token_counts, toxicity, word_pieces

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def made_texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(200)]
    some = [" ".join(rng.choices(words, k=k)) for k in (3, 49, 50, 51, 200, 400)]
    shared = " ".join(rng.choices(words, k=150))
    within = [f"{some[4]} {shared} end", f"{shared} {some[5]}", f"{shared} {shared}"]
    personal = ["ann@example.com, 10.0.0.1 and 10.0.0.256", "é 4111 1111 1111 1111 or 4111-1111-1111-1112", "call +1 (555) 010-9999 now"]
    parts = ["@", ".", "-", " ", "+", "(", ")", "1", "25", "300", "4111", "a", "é", "x.org", "10.1.2.3"]
    noise = ["".join(rng.choices(parts, k=60)) for _ in range(60)]
    odd = [None, "", " \n\t", "<|endoftext|> </s> 😀", "same words here " * 40, " ".join(rng.choices(words, k=6000))]
    return some + within + personal + noise + odd


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_texts()))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, t, 1) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def rows_by_id(df, texts):
    rows = df.collect()
    assert len(rows) == len(texts)
    return {r["doc_id"]: r for r in rows}


@pytest.fixture(scope="module")
def word_ids(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    return ids, {i: library.decode(x, skip_special_tokens=False) for i, x in ids.items()}


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_token_counts(spark, folder, texts):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for i, row in rows_by_id(token_counts.document_token_counts(spark, folder), texts).items():
        n = len(library.encode(texts[i] or ""))
        assert tuple(row)[1:4] == (len((texts[i] or "").encode()), n, n > 4096)


def test_encoding_digests(spark, folder, texts, word_ids):
    ids, decoded = word_ids
    for i, row in rows_by_id(word_pieces.document_encoding_digests(spark, folder), texts).items():
        assert tuple(row)[1:] == (len(ids[i]), sha256(packed(ids[i])).hexdigest(), sha256(decoded[i].encode()).hexdigest())


def test_packed_pieces(spark, folder, word_ids):
    expected = set()
    for i, ids in word_ids[0].items():
        ended = [*ids, 0]
        for piece, start in enumerate(range(0, len(ended), 2048)):
            part = ended[start : start + 2048]
            expected.add((i, piece, start, len(part), zlib.crc32(packed(part))))
    rows = packing.packed_documents(spark, folder).collect()
    assert len(rows) == len(expected) and {tuple(r)[:5] for r in rows} == expected
    assert max(piece for _, piece, *_ in expected) > 0  # one text is cut
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 2048


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text):
    def digits(found):
        return re.sub("[^0-9]", "", found)

    kinds = {
        "email": (EMAIL, lambda m: True),
        "ip": (IP, lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (CARD, lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (PHONE, lambda m: 9 <= len(digits(m)) <= 15),
    }
    return {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text) if fits(m[0])] for k, (p, fits) in kinds.items()}


def test_personal_data_in_fixed_formats(spark, folder, texts):
    seen = Counter()
    for i, row in rows_by_id(private_data.document_private_data(spark, folder), texts).items():
        spans = base_spans(texts[i] or "")
        written = ",".join(s for found in spans.values() for s in found)
        assert [row[f"n_{kind}"] for kind in spans] == [len(found) for found in spans.values()], texts[i]
        assert row["base_sha256"] == sha256(written.encode()).hexdigest()
        assert row["spans"].startswith(written)
        seen.update({kind: len(found) for kind, found in spans.items()})
    assert min(seen.values()) > 0


def test_base_rules_reject(spark, folder, texts):
    rows = rows_by_id(quality_rules.document_quality(spark, folder), texts)
    for i, row in rows.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        times = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if times[tuple(words[k : k + 3])] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (row["n_words"], row["n_repeat_words"], row["base_failed"]) == (len(words), len(repeated), failed)
        assert not (row["kept"] and failed)


def test_repeated_strings_go(spark, folder, texts):
    length = 400
    data = {i: (t or "").encode() for i, t in texts.items()}
    times = Counter(d[k : k + length] for d in data.values() for k in range(len(d) - length + 1))
    for i, row in rows_by_id(repeated_text.document_repeats(spark, folder), texts).items():
        gone = bytearray(len(data[i]))
        for k in range(len(data[i]) - length + 1):
            if times[data[i][k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data[i], gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert tuple(row)[1:5] == (len(data[i]), sum(gone), spans, sha256(kept).hexdigest())


def test_toxicity_of_rows_that_are_not_learned_from(spark, tmp_path):
    rng = random.Random(5)
    insults, places = ["you are a stupid idiot", "you pathetic moron"], ["garden", "river", "harbour", "library", "market"]
    toxic = {i: int(i % 4 == 0) for i in range(240)}
    said = {i: f"The {rng.choice(places)} was quiet. {rng.choice(insults) if t else 'We walked on'}." for i, t in toxic.items()}
    said[240] = None
    spark.createDataFrame(list(said.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")

    def judged(name, flip):
        labels = [(i, t ^ flip(i)) for i, t in toxic.items()]
        path = tmp_path / name
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
        spark.read.parquet(f"{tmp_path}/documents.parquet").write.parquet(f"{path}/documents.parquet")
        return rows_by_id(toxicity.document_toxicity(spark, str(path)), said)

    def held_out(i):
        return zlib.crc32(str(i).encode()) % 3 == 1

    rows = judged("given", lambda i: 0)
    for i, row in rows.items():
        assert row["held_out"] == held_out(i) and 0 <= row["score"] <= 1
        assert row["predicted"] == int(row["score"] >= 0.7) == toxic.get(i, 0)
    # Labels of held-out rows play no part.
    assert {i: r["score"] for i, r in judged("flipped", lambda i: int(held_out(i))).items()} == pytest.approx({i: r["score"] for i, r in rows.items()})

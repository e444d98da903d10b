import hashlib
import re
from collections import Counter

from corpora import docs, odd_rows, prose
from pyspark.sql import functions as F

from dqloop.llm.infilling import MARKS, PieceTable, arrange, inverse, rearranged, restore, restored


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_arranged_and_restored_texts(spark, scratch):
    rows = odd_rows() + [(100 + i, prose(i % 40, i) + "é!𝒳\n" * (i % 3), "en", "x", 1) for i in range(300)]
    rows += [(1000 + i, t, "en", "x", 1) for i, t in enumerate(["a <P> b", "<S>", "x<M>", "<P", "S>", "<", ">", "<<P >", "P><S", "\x00a\x00", "<P"] * 3)]
    found = docs(spark, rows, scratch).select("doc_id", "text", arrange("text", "doc_id").alias("a")).select("doc_id", "text", "a.*")
    found = found.withColumn("back", restore("output", "form")).collect()
    assert Counter(tuple(r)[:1] + tuple(r)[2:7] for r in found) == Counter(expected(*r[:2]) for r in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert r.back.text == (r.text or "")
        assert (r.output_sha256, r.back.sha256) == tuple(hashlib.sha256(t.encode()).hexdigest() for t in (r.output, r.text or ""))


def test_empty_table_and_other_settings(spark, scratch):
    frame = docs(spark, odd_rows(), scratch)
    assert frame.limit(0).select(arrange("text", "doc_id")).count() == 0
    forms = frame.select(arrange("text", F.col("doc_id"), seed=2, plain_percent=0, spm_percent=100).alias("a"), "text")
    assert {r.a.form for r in forms.collect() if r.text} == {"spm"}


def test_pieces_refer_to_the_text_and_the_inverse_order_restores_it():
    order = (3, 0, 2, 1)
    assert [order[i] for i in inverse(order)] == [0, 1, 2, 3]
    text = memoryview(b"one two three")
    table = rearranged(text, 4, 8, "psm")
    assert b"".join(table) == b"<P>one <S>three<M>two " and table.buffers == (text, MARKS)
    assert restored(b"".join(table), "psm").sha256() == PieceTable.of(text).sha256()

"""Rearranged texts against a plain version written with strings, on made-up texts."""

import hashlib
import re

from lendlake.llm import infilling

TEXTS = ["", None, "one line", "\n", "\n\n\n", "a\nb\nc\nd\n", "é\nüü\r\n中文 x\nlast", "has <M> inside\nline", "<P\n>S>\n",
         "x" * 300_000 + "\n" + "é" * 200_000, *["\n".join(f"line {k} of {n}" for k in range(n)) for n in range(2, 40)]]


def plain_version(doc_id, text, share=100, first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return len(lines), "plain", None, None, text
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
    if h[3] % 100 < first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_rearranged_and_restored(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for share in (100, 40):
        rows = infilling.infilled(docs.selectExpr("*", "'x' AS output", "1 AS form"), share=share)
        got = {r.doc_id: r for r in infilling.restored(rows).join(rows.select("doc_id", "output"), "doc_id").collect()}
        assert len(got) == len(TEXTS)
        for doc_id, text in enumerate(TEXTS):
            r = got[doc_id]
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(doc_id, text, share)
            assert r.text == (text or "")
            assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
            assert r.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}


def test_repeated_and_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (None, "a\nb"), (None, None)], "doc_id long, text string")
    rows = infilling.restored(infilling.infilled(docs), with_text=False).collect()
    assert len(rows) == 4 and len({r.restored_sha256 for r in rows}) == 2
    assert infilling.restored(infilling.infilled(docs.limit(0))).count() == 0

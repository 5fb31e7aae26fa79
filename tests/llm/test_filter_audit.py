"""The filter report against one that applies the filters document by document."""

from itertools import permutations

from shelfspark.llm import filter_audit

# Made up to fail the filters in many combinations.
PLAIN = " ".join(f"word{i}" for i in range(220))
TEXTS = [None, "", PLAIN, PLAIN, "same " * 250, "SHOUT " * 250, PLAIN + " 5%", PLAIN.upper(), "short", "short", "a|b",
         "é" * 150 + " Ü    x", "\t\n\x0b\x0c\r \x1c\x85", PLAIN + "　end", "q" * 100_000, "x" * 70 + " " + "x" * 70,
         "same " * 250, PLAIN.upper()]


def fails(text: str, earlier: list[str]) -> str:
    words = text.encode().split()
    return "".join(name for name, failed in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
        "E": text in earlier}.items() if failed)


def brute_force(rows, labels):
    failed = [(r[2] or "", fails(r[1] or "", [o[1] or "" for o in rows if o[0] < r[0]]), labels.get(r[0], (0, 0))) for r in rows]
    report = {}
    removed_in_all = {}
    for part in {f[0] for f in failed}:
        for order in permutations("ABCDE"):
            left = [f for f in failed if f[0] == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                report[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in f[1] for f in gone),
                    sum(f[0] == part and f[1] == name for f in failed), sum(f[2][0] == 1 for f in removed),
                    sum(f[2][1] == 1 for f in removed)]
                gone += removed
                removed_in_all[part, name] = removed_in_all.get((part, name), 0) + len(removed)
    return {k: (*v, removed_in_all[k[0], k[1][k[2] - 1]]) for k, v in report.items()}


def test_report_equals_applying_every_order(spark):
    rows = [(i, t, ("en", "de", None)[i % 3], "clash") for i, t in enumerate(TEXTS)]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, len(TEXTS), 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string")
    said = spark.createDataFrame([(k, *v, "clash") for k, v in labels.items()] + [(2, None, None, None)],
                                 "doc_id long, quality int, toxic int, lang string")
    report = filter_audit.audit_filters(docs, said).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in report} == brute_force(rows, labels)
    assert len(report) == 3 * 120 * 5


def test_measures_of_whole_texts(spark):
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string")
    for row in filter_audit.measure_texts(docs).collect():
        text = TEXTS[row["doc_id"]] or ""
        words = text.encode().split()
        assert (row["n_words"], row["n_distinct_words"], row["n_chars"]) == (len(words), len(set(words)), len(text))


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a", "en"), (None, "a", "en"), (1, "b", "en"), (None, "b", "en"), (1, "b", "en")],
                                 "doc_id long, text string, lang string")
    marked = filter_audit.mark_repeats(filter_audit.measure_texts(docs)).select("doc_id", "n_words", "is_repeat").collect()
    assert sorted((r["doc_id"] or 0, r["is_repeat"]) for r in marked) == [(0, False), (0, False), (0, True), (1, False), (1, False)]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0

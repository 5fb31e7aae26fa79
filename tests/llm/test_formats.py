"""Chat formatting, web archives and URL rules on small made-up rows."""

import hashlib

import pytest

from shelfspark.llm import chat_format, url_rules, warc


def test_conversations_read_back(spark):
    # Made-up turns that hold the template's own marks.
    turns = [(1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", r"\### Assistant: </turn> ok"),
             (1, 2, "assistant", None), (2, 0, "a: b\\", "####\n</turn>\n### user: x"), (2, 1, "assistant", "a"),
             (2, 1, "assistant", "a"), (2, None, None, "first")]
    turns += [(3, i, ("user", "assistant")[i % 2], f"text {i} </turn>" * (i % 3)) for i in range(50)]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, learn string")
    rows = {r["conv_id"]: r for r in chat_format.conversation_digests(frame).collect()}
    assert set(rows) == {1, 2, 3}
    for conv_id, row in rows.items():
        own = sorted((t for t in turns if t[0] == conv_id), key=lambda t: (t[1] is not None, t[1] or 0))
        own = [(role or "", text or "") for _, _, role, text in own]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
        assert row["formatted_chars"] == len(chat_format.marked_turns(own))
    assert chat_format.conversation_digests(frame.limit(0)).count() == 0


def test_a_template_that_rewrites_history_is_reported():
    def shortened(turns):
        return "".join(f"<{role}>{text if at == len(turns) - 1 else text[:3]}" for at, (role, text) in enumerate(turns))

    with pytest.raises(chat_format.HistoryRewritten):
        chat_format.locate(shortened, [("assistant", "long thoughts")], ("user", "next"))
    piece, begins, ends = chat_format.locate(lambda turns: "^" + "".join(f"[{t}]" for _, t in turns), [], ("user", "]]"))
    assert piece[begins:ends] == "]]"


def test_templates_see_the_whole_conversation(spark):
    def numbered(turns):
        return f"{turns[0][1]}\n" + "".join(f"{at}. {role}: {text}\n" for at, (role, text) in enumerate(turns, 1))

    def forgetful(turns):
        return "".join(f"{role}: {'...' if at == 0 and len(turns) > 11 else text}\n" for at, (role, text) in enumerate(turns))

    # Made-up turns.
    turns = [(1, i, ("user", "assistant")[i % 2], f"text {i}") for i in range(25)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = sorted(chat_format.format_turns(frame, numbered).collect(), key=lambda r: r["turn_no"])
    assert "".join(r["formatted"] for r in rows) == numbered([t[2:] for t in turns])
    assert [r["formatted"][r["text_begins"]:r["text_ends"]] for r in rows[1:]] == [t[3] for t in turns[1:]]
    with pytest.raises(Exception, match="changed the text of the 11 turns before it"):
        chat_format.format_turns(frame, forgetful).collect()
    with pytest.raises(Exception, match="the text of 12 turns is not that of each turn alone"):
        chat_format.format_turns(frame, chat_format.turn_by_turn(forgetful)).collect()


def test_a_template_that_slips_once_is_reported(spark):
    @chat_format.turn_by_turn
    def slips(turns):
        return "".join(f"{role}: {text}\n" for role, text in turns) + "!" * (len(turns) == 5)

    # Made-up turns.
    frame = spark.createDataFrame([(1, i, "user", f"text {i}") for i in range(7)], "conv_id long, turn long, role string, text string")
    with pytest.raises(Exception, match="the text of 5 turns is not that of each turn alone"):
        chat_format.format_turns(frame, slips).collect()


def test_archives_hold_every_page(spark):
    large, long_page = "<p>same</p>" * 100, "é" * 150_000
    pages = [(1, "http://a.net/", large), (2, None, large), (9, "x y\r\nz", large), (3, "http://b.org/", None), (4, "u", ""),
             (5, "u", "short"), (6, "u", "short"), (7, "http://c/", long_page), (8, "u", "WARC/1.1\r\n\r\n\r\n0\r\n\r\n")]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    rows = {r["page_id"]: r for r in warc.archive_round_trip(frame).collect()}
    assert set(rows) == {p[0] for p in pages}
    for page_id, _, html in pages:
        data, row = (html or "").encode(), rows[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 9) if page_id in (1, 2) else ("response", None))


def test_a_missing_segment_is_noticed(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u", "x" * 200_000), (2, "u", "y" * 200_000)], "page_id long, url string, html string")
    warc.write_archives(pages, scratch_dir + "/archives")
    records = warc.read_records(spark, scratch_dir + "/archives")
    assert records.where("record_type = 'continuation'").count() == 6
    lost = records.where("NOT (segment_number = 3 AND origin_id LIKE '<urn:page:1:%')")
    names = [f"<urn:page:{i}:{hashlib.sha1(letter * 200_000).hexdigest()}>" for i, letter in ((1, b"x"), (2, b"y"))]
    assert {r["record_id"]: r["complete"] for r in warc.join_segments(lost).collect()} == {names[0]: False, names[1]: True}


def test_pages_that_share_an_id_or_have_none_are_all_stored(spark):
    pages = [(1, "x" * 70_000), (1, "y" * 70_000), (1, "y" * 70_000), (1, "a"), (1, "a"), (None, "z" * 70_000), (None, "b"), (None, None)]
    frame = spark.createDataFrame([(i, "u", html) for i, html in pages], "page_id long, url string, html string")
    found = [(r["page_id"], r["payload_digest"], r["record_type"]) for r in warc.archive_round_trip(frame).collect()]
    stored = [(i, hashlib.sha1((html or "").encode()).hexdigest(), "response") for i, html in pages]
    assert sorted(found, key=str) == sorted(stored, key=str)


def test_broken_chunks_are_an_error():
    assert warc.from_chunks(warc.to_chunks(b"a" * 20_000)) == b"a" * 20_000
    with pytest.raises(ValueError):
        warc.from_chunks(b"5\r\nabcdefgh\r\n0\r\n\r\n")


URLS = {
    "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "http://A.EXAMPLE.Net/de/1?q=/en/": ("a.example.net", "/de/1", "net/", "block"),
    "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
    "https://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
    "https://x.org/fr": ("x.org", "/fr", None, "allow"),
    "https://x.org/fr/#/a": ("x.org", "/fr/", "org/fr/", "allow"),
    "http://net": ("net", "", None, "allow"),
    "http://net?x=http://y.org/": ("net", "", None, "allow"),
    "no address": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://" + "a." * 3000 + "net/" + "en/" * 3000: ("a." * 3000 + "net", "/" + "en/" * 3000, "net/", "block"),
}


def test_url_verdicts(spark):
    frame = spark.createDataFrame([(u, "x", "y") for u in URLS] * 2, "url string, host string, verdict string")
    rows = url_rules.judge_urls(frame, url_rules.rules_frame(spark)).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == URLS[r["url"]]
    assert url_rules.judge_urls(frame, url_rules.rules_frame(spark).limit(0)).where("rule IS NOT NULL").count() == 0

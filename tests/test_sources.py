"""List files and landed responses: stripping, strict integers, classification, scans."""

from __future__ import annotations

import pytest

from podium.sources import lists
from podium.sources import responses as rsp

from .rows import calls, list_lines, ok


def test_roster_strips_skips_lowercases_and_keeps_first_line(spark):
    lines = ["Ann", "", "# x", "\tANN\r", "bob", " Bob ", "c#d", "  #late"]
    got = {(r.handle, r.first_line) for r in lists.read_roster(list_lines(spark, "handles.txt", lines)).collect()}
    assert got == {("ann", 0), ("bob", 4), ("c#d", 6)}


def test_empty_roster_is_an_error(spark):
    with pytest.raises(lists.EmptyRosterError):
        lists.read_roster(list_lines(spark, "handles.txt", ["# nobody", "  "]))


def test_contest_list_keeps_only_signed_ascii_integers(spark):
    lines = ["7", "x", "7", "12.7", "9 # note", "1_000", "+3049", "-2", "٣", " 42 ", "99999999999999999999"]
    got = [(r.line_no, r.contest_id) for r in lists.read_contest_list(list_lines(spark, "contests.txt", lines)).collect()]
    assert sorted(got) == [(0, 7), (2, 7), (6, 3049), (7, -2), (9, 42)]


def test_unwrap_classifies_every_call(spark):
    raw = calls(
        spark,
        [
            (1, "user.rating", "ann", 0, 0, {"status": "FAILED", "comment": "limit"}),
            (1, "user.rating", "bob", 0, 0, {"status": "FAILED"}),
            (1, "user.rating", "cat", 0, 0, "<html><body>502</body></html>"),
            (1, "user.rating", "dan", 0, 0, '{"status":"OK","result":[{"contestId":'),
            (1, "user.rating", "eve", 0, 0, ok([])),
            (1, "user.rating", "fay", 0, 0, None),
            (1, "user.rating", "fay", 0, 0, None),
        ],
    )
    got = sorted((r.request_key, r.outcome, r.reason) for r in rsp.unwrap_responses(raw).collect())
    assert got == [
        ("ann", "failed", "limit"),
        ("bob", "failed", "no comment"),
        ("cat", "malformed", None),
        ("dan", "malformed", None),
        ("eve", "ok", None),
        ("fay", "failed", "no response"),
        ("fay", "failed", "no response"),
    ]


def test_rating_scan_skips_entries_without_contest(spark):
    raw = calls(
        spark,
        [
            (1, "user.rating", "Ann", 0, 0, ok([{"contestId": 5, "contestName": "Five"}, {"contestName": "none"}, {"contestId": 6}])),
            (1, "user.rating", "bob", 0, 0, ok([])),
        ],
    )
    got = [(r.handle, r.entry_pos, r.contest_id, r.contest_name) for r in rsp.scan_rating_history(raw).collect()]
    assert sorted(got) == [("ann", 0, 5, "Five"), ("ann", 2, 6, None)]


def test_submission_scan_defaults(spark):
    raw = calls(
        spark,
        [
            (
                1,
                "contest.status",
                "10",
                0,
                0,
                ok(
                    [
                        {"id": 3, "verdict": "OK", "problem": {}, "author": {"members": []}},
                        {"id": 2, "creationTimeSeconds": 50, "problem": {"index": "B"},
                         "author": {"members": [{"handle": "Ann"}], "participantType": "CONTESTANT"}},
                    ]
                ),
            )
        ],
    )
    got = sorted(
        (r.submission_id, r.creation_time_seconds, r.verdict, r.problem_index, r.lead_handle, r.contest_id)
        for r in rsp.scan_submission_pages(raw).collect()
    )
    assert got == [(2, 50, None, "B", "Ann", 10), (3, 0, "OK", "", None, 10)]


def test_text_behind_the_object_is_malformed(spark):
    bodies = ['{"status": "OK"} more', '{"status": "OK"}, {"status": "OK"}', '{"status": "OK"}\n']
    raw = calls(spark, [(1, "user.rating", str(i), 0, 0, b) for i, b in enumerate(bodies)])
    got = {r.request_key: r.outcome for r in rsp.unwrap_responses(raw).collect()}
    assert got == {"0": "malformed", "1": "malformed", "2": "ok"}

"""Repaired conversations against a plain search; all turns are made up for the test."""

import heapq
import random

import pytest

from riverline.llm import conversation_repair
from riverline.llm.conversation_repair import Costs, repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def faults_of(rows):
    seen, out = set(), []
    for _, role, text in rows:
        visible = text.strip(" \t\n\v\f\r")
        out.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def plainly(rows, costs):
    """The cheapest edits of one conversation, by always going on from the cheapest beginning."""
    faults, heap, done = faults_of(rows), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, before, kept = heapq.heappop(heap)
        if (at, before) in done:
            continue
        done.add((at, before))
        if at == len(rows) and before in ("", "a"):
            return cost, audit, list(kept)
        role = "assistant" if before == "u" else "user"
        heapq.heappush(heap, (cost + costs.insert, audit + "I", at, role[0], (*kept, (role, ""))))
        if at < len(rows):
            heapq.heappush(heap, (cost + costs.delete, audit + "D", at + 1, before, kept))
            if faults[at] not in ("blank", "duplicate"):
                extra = costs.truncated * (faults[at] == "truncated")
                heapq.heappush(heap, (cost + costs.rerole + extra, audit + "R", at + 1, role[0], (*kept, (role, rows[at][2]))))
                if rows[at][1][:1] in (role[0], "" if before else "s") and rows[at][1]:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, rows[at][1][0], (*kept, rows[at][1:])))


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(3)
    rows = []
    for conv_id in range(150):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 30])):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""]) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = rng.choice(["", " \n", None, "no end", "Same.", "é? "]) if rng.random() < 0.3 else f"Turn {turn}."
            rows += [(conv_id, rng.choice([turn, turn, turn, turn + 3, None]), role, text, "x")] * rng.choice([1, 1, 1, 1, 2])
    return rows


@pytest.mark.parametrize(("piece", "costs"), [(200, Costs()), (3, Costs()), (1, Costs(rerole=3, delete=3, insert=3, truncated=1))])
def test_equal_to_plain_search(spark, turns, monkeypatch, piece, costs):
    monkeypatch.setattr(conversation_repair, "PIECE_TURNS", piece)
    report, repaired = repair(spark.createDataFrame(turns, SCHEMA).repartition(5), costs)
    texts = {}
    for r in sorted(repaired.collect()):
        assert r["place"] == len(texts.setdefault(r["conv_id"], []))
        texts[r["conv_id"]].append((r["role"], r["text"]))
    found = {r["conv_id"]: r for r in report.collect()}
    for conv_id in range(150):
        rows = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x, _ in turns if c == conv_id]
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode()))
        cost, audit, kept = plainly(rows, costs)
        r, faults, numbers = found[conv_id], faults_of(rows), {t for t, _, _ in rows if t is not None}
        assert (r["cost"], r["audit"], texts.get(conv_id, [])) == (cost, audit, kept)
        assert [r[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_one_very_long_conversation(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None) for i in range(5000) if i != 2500]
    report, repaired = repair(spark.createDataFrame(rows, SCHEMA))
    row = report.first()
    assert (row["gaps"], row["illegal"], row["cost"]) == (1, 1, 2) and sorted(row["audit"]) == ["D"] + ["K"] * 4998
    assert repaired.count() == 4998


def test_no_turns(spark):
    report, repaired = repair(spark.createDataFrame([(None, 1, "user", "No conversation.", None)], SCHEMA))
    assert report.isEmpty() and repaired.isEmpty()

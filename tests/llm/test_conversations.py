import hashlib
import heapq
import random

import pytest

from odflow.llm.conversations import apply_repairs, audit_conversations, plan_repairs

SPACE = " \t\n\x0b\f\r"
LEGAL = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def by_search(rows):
    """The audit row of one conversation by a best-first search over whole edit sequences."""
    rows = [(t, r or "", x or "") for t, r, x in rows]
    seen, faults = set(), []
    for _, role, text in rows:
        visible = text.rstrip(SPACE)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, best = [(0, "", 0, "", ())], {}
    while True:
        cost, audit, i, state, turns = heapq.heappop(queue)
        if i == len(rows) and state in ("", "a"):
            break
        if best.setdefault((i, state), (cost, audit)) < (cost, audit) and best[i, state][0] < cost:
            continue
        for role in ("user", "assistant"):
            if role[0] in LEGAL[state]:
                heapq.heappush(queue, (cost + 3, audit + "I", i, role[0], (*turns, role + ":")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, state, turns))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                if role[:1] in LEGAL[state]:
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, role[0], (*turns, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    if new[0] in LEGAL[state]:
                        heapq.heappush(queue, (cost + extra + 3, audit + "R", i + 1, new[0], (*turns, f"{new}:{text}")))
    numbers = [t for t, _, _ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(turns).encode()).hexdigest()), turns


@pytest.fixture(autouse=True)
def shuffled_joins(spark):
    """Joins shuffle their rows as on large tables, so that none keeps an order by chance."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns: each conversation has a different mix of faults, and turn numbers that don't repeat."""
    rng, made = random.Random(5), {}
    for i in range(400):
        turn, rows = rng.randrange(3), []
        for _ in range(rng.randrange(1, 9)):
            rows.append((turn, rng.choice(["user", "assistant"] * 3 + ["system", "tool", "", None]), rng.choice(["Yes.", "No", "Why? ", "\t\n", "", None, f"Text {turn}.", f"Text {turn}\n"])))
            turn += rng.choice([1, 1, 1, 2])
        made[i] = rows
    made[400] = [(None, "user", "Only one."), (3, "user", "Hello."), (4, "user", "Hello."), (4, "user", "Hello.")]
    made[None] = [(0, "system", "Rules.")]
    return made


def test_repairs_equal_a_full_search(spark, conversations):
    turns = spark.createDataFrame([(i, *row, 1) for i, rows in conversations.items() for row in rows], "conv_id long, turn long, role string, text string, cost int").repartition(5)
    everyone = spark.createDataFrame([(i,) for i in [*conversations, 999, 999]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in audit_conversations(turns, everyone).collect()}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {i: by_search(rows)[0] for i, rows in conversations.items()}


def test_a_conversation_with_most_turns_is_cut_into_stretches(spark):
    rng = random.Random(6)
    rows = [(k, rng.choice(["user", "assistant", "assistant", "system"]), rng.choice([f"Text {k}.", f"Text {k}", "Again."])) for k in range(150)]
    turns = spark.createDataFrame([(7, *row) for row in rows] + [(i, 0, "user", "Hi.") for i in range(8, 20)], "conv_id long, turn long, role string, text string")
    planned = plan_repairs(turns).where("conv_id = 7")
    assert planned.selectExpr("count(distinct place >> 31)").first()[0] > 3
    expected, left = by_search(rows)
    assert "".join(r.edits for r in planned.orderBy("place").collect()) == expected[6]
    assert [f"{r.role}:{r.text}" for r in apply_repairs(planned).orderBy("place", "part").collect()] == list(left)
    assert [r for r in audit_conversations(turns, turns).collect() if r.conv_id == 7] == [(7, *expected)]


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert audit_conversations(turns, turns).count() == 0

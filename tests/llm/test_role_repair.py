import itertools
import random
from collections import defaultdict

from ledgerline.llm.role_repair import INSERT, MERGE, NAME_UNKNOWN, RELABEL, ROLES, repair_roles

SCHEMA = "conv_id long, turn long, role string, text string, place int"
COSTS = {"keep": 0, "merge": MERGE, "relabel": RELABEL, "relabel and merge": RELABEL + MERGE, "insert": INSERT}


def least_cost(roles):
    """Try every assignment of roles; between turns, merge, go on or insert one turn."""
    best = float("inf")
    for chosen in itertools.product(ROLES, repeat=len(roles)):
        cost, before = 0, None
        for own, role in zip(roles, chosen, strict=True):
            cost += 0 if own == role else NAME_UNKNOWN if own not in ROLES else RELABEL
            legal = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
            if role not in legal[before]:
                if role == before:
                    cost += MERGE
                elif any(role in legal[x] for x in legal[before]):
                    cost += INSERT
                else:
                    cost = float("inf")
            before = role
        best = min(best, cost)
    return best


def repaired(spark, rows):
    found = defaultdict(list)
    for r in sorted(repair_roles(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: (r.part, r.place)):
        found[r.conv_id].append(r)
    return found


def cost_of(rows):
    return sum(NAME_UNKNOWN + COSTS[r.action] - RELABEL if "relabel" in r.action and r.original_role not in ROLES else COSTS[r.action] for r in rows)


def speakers(rows):
    return [r.role for r in rows if "merge" not in r.action]


def test_costs_equal_brute_force_across_chunks(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.role_repair.CHUNK_TURNS", 3)
    draw = random.Random(6)
    made_up = {c: [draw.choice([*ROLES, "user", "assistant", None, "bot"]) for _ in range(draw.randrange(1, 7))] for c in range(150)}
    found = repaired(spark, [(c, k, role, f"text {k}", 1) for c, roles in made_up.items() for k, role in enumerate(roles)])
    for c, roles in made_up.items():
        assert cost_of(found[c]) == least_cost(roles), roles
        assert [r.original_role for r in found[c] if r.action != "insert"] == roles
        said = speakers(found[c])
        said = said[1:] if said[0] == "system" else said
        assert said == [ROLES[1 + k % 2] for k in range(len(said))]


def test_long_conversation_and_odd_turns(spark):
    rows = [(1, k, "user" if k % 2 else "assistant", "x", 0) for k in range(1, 5000)]
    rows += [(None, 1, "user", None, 0), (2, None, "assistant", "later", 0), (2, 3, "USER ", "first", 0), (2, 3, "USER ", "first", 0)]
    found = repaired(spark, rows)
    assert len(found[1]) == 4999 and {r.action for r in found[1]} == {"keep"}
    assert "".join(r.rendered for r in found[2]) == "<|user|>\nfirst\nfirst\n<|assistant|>\nlater"
    assert found[None][0].text == ""


def test_empty_table(spark):
    assert repair_roles(spark.createDataFrame([], SCHEMA)).count() == 0

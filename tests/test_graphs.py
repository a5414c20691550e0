"""Tests for connected components and tree traversal against brute-force implementations."""

import random
from collections import defaultdict

from snaptally.operators.components import connected_components
from snaptally.operators.plan_trees import plan_tree_rollup
from tests.builders import make_df, make_fleet
from tests.compare import rows


def reference_connected_components(edges: list[tuple]) -> list[tuple]:
    components = {(scope, member): {member} for scope, member, _ in edges}
    first_member = {}
    for scope, member, link in edges:
        if link is not None:
            neighbor = first_member.setdefault((scope, link), member)
            merged = components[scope, member] | components[scope, neighbor]
            components.update({(scope, name): merged for name in merged})
    return sorted(
        (*node, min(component), len(component))
        for node, component in components.items()
    )


def test_connected_components_handles_long_chains_skew_and_isolated_nodes(spark):
    rng = random.Random(5)
    chain = [("chain", f"n{n + offset:04}", n) for n in range(600) for offset in (0, 1)]
    hot_link = [("star", f"n{n:04}", 1) for n in range(600)]
    hot_member = [("fan", name, n) for n in range(300) for name in ("hub", f"n{n}")]
    names = [*(f"n{n:04}" for n in range(200)), "", "N0001", "n0001 ", "～", "😀"]
    sparse = [("mix", rng.choice(names), rng.randrange(250)) for _ in range(300)]
    unlinked = [("mix", name, None) for name in names]
    edges = chain + hot_link + hot_member + sparse * 2 + unlinked

    columns = dict(zip(("scope", "member", "link"), zip(*edges)))
    components_df = connected_components(
        make_df(spark, **columns), ["scope"], "member", "link"
    )
    assert rows(components_df) == reference_connected_components(edges)


def reference_lineages(steps: list[dict]) -> list[tuple]:
    steps_by_key = {(step["plan_hash_value"], step["step_id"]): step for step in steps}
    lineages, subtrees = {}, defaultdict(list)
    for key, step in steps_by_key.items():
        lineage = [step]
        while (
            parent := steps_by_key.get((key[0], lineage[0]["parent_id"]))
        ) and parent not in lineage:
            lineage.insert(0, parent)
        if not parent:
            lineages[key] = lineage
            for ancestor in lineage:
                subtrees[key[0], ancestor["step_id"]].append(step)

    def summarize_step(key: tuple) -> tuple:
        child_costs = [
            step["cost"] or 0 for step in subtrees[key] if step["parent_id"] == key[1]
        ]
        cost = steps_by_key[key]["cost"]
        return (
            *key,
            lineages[key][0]["step_id"],
            " > ".join(step["operation"] or "?" for step in lineages[key]),
            len(subtrees[key]),
            sum(step["operation"] == "FULL SCAN" for step in subtrees[key]),
            None if cost is None else cost - sum(child_costs),
        )

    return sorted(map(summarize_step, lineages))


def test_plan_tree_rollup_handles_arbitrary_topologies(spark):
    rng = random.Random(7)
    topologies = {
        "deep chain": [None, *range(130)],
        "upside down": list(range(1, 12)),
        "wide": [None] + [0] * 300,
        "own parent": [0, 0, None],
        "long cycle with a tail": [36, *range(45)],
        "anything": [rng.randrange(70) for _ in range(60)],
    }
    steps = [
        {
            "plan_hash_value": plan_hash,
            "step_id": step_id,
            "parent_id": parent_id,
            "operation": rng.choice(["FULL SCAN", "SORT", None]),
            "cost": rng.choice([None, 1, 40]),
        }
        for plan_hash, parent_ids in enumerate(topologies.values())
        for step_id, parent_id in enumerate(parent_ids)
    ]
    rollup_df = plan_tree_rollup(make_fleet(spark, plan_steps=steps * 2))
    assert rows(rollup_df.drop("server")) == reference_lineages(steps)

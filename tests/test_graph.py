import random

from rollbook.model import STUDENTS
from rollbook.operators.graph import connected_components, resolve_roots
from rollbook.plans.identity.resolution import cluster_duplicate_students
from tests.support import collect_multiset, make_df


def test_resolve_roots_follows_long_chains_and_returns_null_for_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(300)]
    cycle_edges = [
        (1_000, 1_001),
        (1_001, 1_000),
        (2_000, 2_001),
        (2_001, 2_002),
        (2_002, 2_000),
        (2_003, 2_002),
    ]
    roots_df = resolve_roots(
        make_df(spark, "node int, target int", chain_edges + cycle_edges).coalesce(2)
    )
    expected_chain_rows = [(node, 300, 300 - node) for node in range(300)]
    assert collect_multiset(roots_df) == dict.fromkeys(
        [*expected_chain_rows, *((node, None, None) for node, _ in cycle_edges)], 1
    )


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(7)
    path_nodes = rng.sample(range(150), 150)
    star_edges = [(299, leaf) for leaf in range(200, 299)]
    random_edges = [
        (rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(160)
    ]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *star_edges,
        *random_edges,
        *random_edges,
        (700, 700),
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = {
        (node, min(component)): 1
        for node, component in components.items()
        if node != min(component)
    }
    assert (
        collect_multiset(
            connected_components(make_df(spark, "one int, other int", edges))
        )
        == expected
    )


def test_students_sharing_skewed_email_form_one_cluster(shuffling):
    # The email addresses are synthetic.
    column_exprs = {
        "student_id": "'S' || id",
        "email": "if(id % 3 = 0, 'office', 's' || id) || '@example.org'",
    }
    students_df = shuffling.range(60_000).selectExpr(
        *(
            f"CAST({column_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
            for field in STUDENTS.schema
        )
    )
    clusters_df = cluster_duplicate_students(students_df.toDF(*STUDENTS.columns))
    assert collect_multiset(
        clusters_df, "group_size", "person_id = if(group_size = 1, student_id, 'S0')"
    ) == {
        (20_000, True): 20_000,
        (1, True): 40_000,
    }

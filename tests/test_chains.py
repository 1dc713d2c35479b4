"""Test message chain root resolution against a plain Python traversal."""

import pytest

from logweir.operators import joins
from logweir.reports.chains import find_chain_roots
from tests.building import make_df, record
from tests.comparing import collect_sorted_rows


def build_chain(
    prefix: str, length: int, first_parent: str | None
) -> dict[str, str | None]:
    return {
        f"{prefix}{n}": f"{prefix}{n - 1}" if n else first_parent for n in range(length)
    }


def resolve_root(parents: dict[str, str | None], message_id: str) -> tuple:
    current_id = message_id
    for depth in range(len(parents)):
        if parents[current_id] not in parents:
            return (
                message_id,
                "orphaned" if parents[current_id] else "rooted",
                current_id,
                depth,
            )
        current_id = parents[current_id]
    return (message_id, "cyclic", None, None)


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, -1])
def test_handles_long_chains_high_fanout_orphans_and_cycles(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    parents = {
        **build_chain("long", 70, None),
        **build_chain("orphan", 33, "unknown"),
        **build_chain("ring", 8, "ring7"),
        **build_chain("below-ring", 5, "ring3"),
        **{f"flood{n}": "long40" for n in range(100)},
        "alone": None,
        "selfish": "selfish",
    }
    records = (
        record(
            n,
            headers=[
                ("message-id", message_id.encode()),
                ("parent-id", (parent_id or "").encode()),
            ],
        )
        for n, (message_id, parent_id) in enumerate(
            [*parents.items(), ("alone", "long3")]
        )
    )
    expected = [resolve_root(parents, message_id) for message_id in sorted(parents)]
    assert collect_sorted_rows(find_chain_roots(make_df(spark, records))) == expected

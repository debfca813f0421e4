"""PageRank kernels for one graph partition (``part``), whose nodes have local indices (``slot``).

The arcs from one partition to another form an edge block (``bundle``), and each step sends one message array per
block. Usually the source partition stores the arcs and pre-aggregates one value per destination. Arcs leaving hubs
form separate blocks: their messages have one value per hub, and the destination partition stores the arcs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Each block has a source row and a destination row. Only the source row sets ``target``, and only the row that
# stores the arcs has ``wires`` (indices into the message array) and ``shares`` (arc weights).
EDGE_BLOCK_SCHEMA = (
    "part int, target int, bundle int, slots binary, wires binary, shares binary"
)
MESSAGE_SCHEMA = "part int, bundle int, amounts binary"
SCORE_SCHEMA = "part int, slot int, previous double, score double"

# Sentinel block id for the scores that a partition sends to itself.
_SELF_BLOCK_ID = -1


def pack(arcs: pa.Table) -> pa.Table:
    """Pack ``arcs`` into the source and destination rows of one edge block."""
    src_part, dst_part, from_hub = (
        arcs[name][0].as_py() for name in ("src_part", "dst_part", "from_hub")
    )
    src, dst, weights = (
        arcs[name].to_numpy() for name in ("src_slot", "dst_slot", "share")
    )
    # Sort so that floating-point sums are bit-for-bit reproducible.
    order = np.argsort(dst.astype(np.int64) << 32 | src)
    src, dst, weights = src[order], dst[order], weights[order]
    unique_slots, message_idx = np.unique(src if from_hub else dst, return_inverse=True)

    def serialize_for_owner(values: np.ndarray) -> list[bytes]:
        return [b"", values.tobytes()] if from_hub else [values.tobytes(), b""]

    return pa.table(
        {
            "part": pa.array([src_part, dst_part], pa.int32()),
            "target": pa.array([dst_part, None], pa.int32()),
            "bundle": pa.array([2 * src_part + from_hub] * 2, pa.int32()),
            "slots": [
                slots.tobytes()
                for slots in ((unique_slots, dst) if from_hub else (src, unique_slots))
            ],
            "wires": serialize_for_owner(message_idx.astype(np.int32)),
            "shares": serialize_for_owner(weights),
        }
    )


def start(bundles: pa.Table, state: pa.Table) -> pa.Table:
    """Build the initial messages from a partition's ``part, slot, score`` rows."""
    return _build_messages(
        bundles,
        state["part"][0].as_py(),
        np.bincount(state["slot"].to_numpy(), state["score"].to_numpy()),
    )


def relay(damping: float, bundles: pa.Table, mail: pa.Table) -> pa.Table:
    """Aggregate a partition's incoming messages into new scores and build the next step's messages."""
    return _build_messages(
        bundles, mail["part"][0].as_py(), _aggregate_messages(damping, bundles, mail)[1]
    )


def finish(damping: float, bundles: pa.Table, mail: pa.Table) -> pa.Table:
    """Aggregate a partition's incoming messages and return each node's previous and new score."""
    previous, scores = _aggregate_messages(damping, bundles, mail)
    part = pa.repeat(mail["part"][0], len(scores))
    slots = np.arange(len(scores), dtype=np.int32)
    return pa.table(
        {"part": part, "slot": slots, "previous": previous, "score": scores}
    )


def _build_messages(
    bundles: pa.Table, partition_id: int, scores: np.ndarray
) -> pa.Table:
    messages = [(partition_id, _SELF_BLOCK_ID, scores.tobytes())]
    for target, block_id, slots, message_idx, weights in _unpack_edge_blocks(
        bundles, outgoing=True
    ):
        payload = (
            np.bincount(message_idx, scores.take(slots) * weights)
            if len(message_idx)
            else scores.take(slots)
        )
        messages.append((target, block_id, payload.tobytes()))
    columns = map(pa.array, zip(*messages), (pa.int32(), pa.int32(), pa.binary()))
    return pa.table(list(columns), names=["part", "bundle", "amounts"])


def _aggregate_messages(
    damping: float, bundles: pa.Table, mail: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    messages = dict(
        zip(
            mail["bundle"].to_pylist(),
            (_binary_to_array(payload, np.float64) for payload in mail["amounts"]),
        )
    )
    contributions = np.zeros(len(messages[_SELF_BLOCK_ID]))
    for _, block_id, slots, message_idx, weights in _unpack_edge_blocks(
        bundles, outgoing=False
    ):
        np.add.at(
            contributions,
            slots,
            (
                messages[block_id].take(message_idx) * weights
                if len(message_idx)
                else messages[block_id]
            ),
        )
    return messages[_SELF_BLOCK_ID], 1.0 - damping + damping * contributions


def _unpack_edge_blocks(
    bundles: pa.Table, outgoing: bool
) -> Iterator[tuple[int | None, int, np.ndarray, np.ndarray, np.ndarray]]:
    targets = bundles["target"].to_pylist()
    block_ids = bundles["bundle"].to_pylist()
    packed_columns = (
        (bundles["slots"], np.int32),
        (bundles["wires"], np.int32),
        (bundles["shares"], np.float64),
    )
    for row in sorted(range(len(block_ids)), key=block_ids.__getitem__):
        if (targets[row] is not None) == outgoing:
            yield targets[row], block_ids[row], *(
                _binary_to_array(column[row], dtype) for column, dtype in packed_columns
            )


def _binary_to_array(scalar: pa.BinaryScalar, dtype: type) -> np.ndarray:
    return np.frombuffer(scalar.as_buffer(), dtype)

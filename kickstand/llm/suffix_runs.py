"""Front-code sorted suffix runs and merge them, reusing longest common prefix (LCP) lengths.

See Bingmann, Sanders and Schimek, "Communication-efficient string sorting", 2020.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence

from kickstand.llm.batches import common_prefix

# (LCP length with the previous suffix, suffix, payload)
Entry = tuple[int, bytes, bytes]

# Entry header: LCP length, remaining suffix length and payload length.
_HEADER_FORMAT = "<III"
_HEADER_SIZE = struct.calcsize(_HEADER_FORMAT)
_EXHAUSTED = (-1, b"", b"")


def encode_run(suffixes: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Sort and encode (suffix, payload) pairs, omitting each suffix's LCP with its predecessor."""
    parts, previous = [], b""
    for suffix, payload in sorted(suffixes):
        lcp = common_prefix(previous, suffix)
        header = struct.pack(_HEADER_FORMAT, lcp, len(suffix) - lcp, len(payload))
        parts += (header, suffix[lcp:], payload)
        previous = suffix
    return b"".join(parts)


def decode_run(run: bytes) -> Iterator[Entry]:
    """Lazily decode the entries of a front-coded run."""
    offset, suffix = 0, b""
    while offset < len(run):
        lcp, tail_size, payload_size = struct.unpack_from(_HEADER_FORMAT, run, offset)
        tail_start = offset + _HEADER_SIZE
        payload_start = tail_start + tail_size
        offset = payload_start + payload_size
        suffix = suffix[:lcp] + run[tail_start:payload_start]
        yield lcp, suffix, run[payload_start:offset]


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs with a loser tree, yielding each entry with its LCP to the previous one.

    Each loser stores its LCP with the suffix that beat it. On the replayed path, that suffix is the
    last one emitted, and the incoming entry gets its LCP with the same suffix from its run. The
    longer LCP wins without a byte comparison. Bytes are compared only on a tie, after the prefix.
    """
    n_runs = len(runs)
    if not n_runs:
        return
    heads = [next(run, _EXHAUSTED) for run in runs]
    lcps = [head[0] for head in heads]

    def compare_heads(left: int, right: int) -> tuple[int, int]:
        lcp = lcps[left]
        if lcp != lcps[right] or lcp < 0:
            return (left, right) if lcp > lcps[right] else (right, left)
        left_suffix = heads[left][1]
        right_suffix = heads[right][1]
        lcp = common_prefix(left_suffix, right_suffix, lcp)
        if left_suffix[lcp : lcp + 1] > right_suffix[lcp : lcp + 1]:
            left, right = right, left
        lcps[right] = lcp
        return left, right

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while lcps[winner] >= 0:
        yield lcps[winner], heads[winner][1], heads[winner][2]
        heads[winner] = next(runs[winner], _EXHAUSTED)
        lcps[winner] = heads[winner][0]
        node = (n_runs + winner) // 2
        while node:
            winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2

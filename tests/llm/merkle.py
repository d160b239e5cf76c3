"""Pure-Python reference implementation of the Merkle manifest, built level by level."""

from collections import defaultdict
from hashlib import sha256


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(*values: object) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_reference_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and an inclusion proof for each input node."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    chunks = [nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)]
    root, parent_proofs = build_reference_tree(
        [digest(*chunk) for chunk in chunks], fan_out
    )
    return root, [
        [("".join(chunk[:index]), "".join(chunk[index + 1 :])), *parent_proof]
        for chunk, parent_proof in zip(chunks, parent_proofs, strict=True)
        for index in range(len(chunk))
    ]


def build_reference_manifest(
    leaves: list[tuple], fan_out: int
) -> tuple[str, list[tuple]]:
    """Return the Merkle root and each ``(id, group, leaf)`` row extended with its subroot and inclusion proof."""
    groups = defaultdict(list)
    for row in sorted(leaves, key=lambda row: (row[0] is not None, row[0], row[2])):
        groups[row[1]].append(row)
    labels = sorted(
        groups, key=lambda label: (label is not None, (label or "").encode())
    )
    subtrees = [
        build_reference_tree([leaf for *_, leaf in groups[label]], fan_out)
        for label in labels
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return root, [
        (*row, subroot, [*leaf_proof, *subroot_proof])
        for label, (subroot, leaf_proofs), subroot_proof in zip(
            labels, subtrees, subroot_proofs, strict=True
        )
        for row, leaf_proof in zip(groups[label], leaf_proofs, strict=True)
    ]

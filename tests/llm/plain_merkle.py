"""An in-memory reference Merkle tree, built level by level, for validating the production implementation."""

from hashlib import sha256
from itertools import groupby

Proof = list[tuple[list[str], list[str]]]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc: dict) -> str:
    fields = (doc.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def build_tree(nodes: list[str]) -> tuple[str, list[Proof]]:
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % 16
            proof.append((nodes[start:position], nodes[position + 1 : start + 16]))
        nodes = [
            digest(*nodes[start : start + 16]) for start in range(0, len(nodes), 16)
        ]
        positions = [position // 16 for position in positions]
    return nodes[0], proofs


def compute_root(node: str, proof: Proof) -> str:
    for left, right in proof:
        node = digest(*left, node, *right)
    return node


def manifest(docs: list[dict]) -> list[tuple[dict, str, str, str, Proof]]:
    """Return each document with its leaf hash, per-source subroot, root hash and inclusion proof."""

    def sort_key(doc: dict) -> tuple:
        source, doc_id = doc["source"], doc["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf(doc),
        )

    source_groups = [
        list(source_docs)
        for _, source_docs in groupby(
            sorted(docs, key=sort_key), lambda doc: doc["source"]
        )
    ]
    subtrees = [
        build_tree(list(map(leaf, source_docs))) for source_docs in source_groups
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees])
    return [
        (doc, leaf(doc), subroot, root, proof + subroot_proof)
        for source_docs, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for doc, proof in zip(source_docs, proofs)
    ]

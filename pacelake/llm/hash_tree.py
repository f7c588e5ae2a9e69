"""A persistent Merkle tree: nodes are immutable, and an update copies only the path to the changed leaf."""

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import batched
from typing import NamedTuple

FAN_OUT = 16
DIGEST_LENGTH = 64


class Node(NamedTuple):
    """A tree node with a SHA-256 hex digest. Leaves and stubs for subtrees stored elsewhere have no `children`."""

    digest: str
    children: tuple["Node", ...] = ()

    @classmethod
    def over(cls, children: Sequence["Node"]) -> "Node":
        """Build the parent node by hashing the concatenated digests of `children`."""
        return cls(
            sha256("".join([child.digest for child in children]).encode()).hexdigest(),
            tuple(children),
        )


class Step(NamedTuple):
    """One level of the path from a node to the root: the node's child index (`slot`) and its `siblings`."""

    slot: int
    siblings: tuple[Node, ...]

    @classmethod
    def parse(cls, slot: int, digests: str) -> "Step":
        """Parse a step from the concatenated `digests` of its siblings."""
        offsets = range(0, len(digests), DIGEST_LENGTH)
        return cls(
            slot,
            tuple(Node(digests[offset : offset + DIGEST_LENGTH]) for offset in offsets),
        )

    def digests(self) -> str:
        """Return the concatenated sibling digests."""
        return "".join([sibling.digest for sibling in self.siblings])


def build_tree(digests: Iterable[str], min_levels: int = 0) -> Node:
    """Build a tree with at least `min_levels` levels above the leaf `digests`, and return its root."""
    nodes = [Node(digest) for digest in digests]
    while len(nodes) > 1 or min_levels > 0:
        nodes, min_levels = [
            Node.over(children) for children in batched(nodes, FAN_OUT)
        ], min_levels - 1
    return nodes[0]


def iter_leaf_paths(
    node: Node, path_to_root: Sequence[Step] = ()
) -> Iterator[tuple[list[Step], list[str]]]:
    """Yield the path to the root and each step's sibling digests for every leaf under `node`, left to right."""
    stack = [(node, list(path_to_root), [step.digests() for step in path_to_root])]
    while stack:
        node, steps, sibling_digests = stack.pop()
        if not node.children:
            yield steps, sibling_digests
        for slot in reversed(range(len(node.children))):
            step = Step(slot, node.children[:slot] + node.children[slot + 1 :])
            stack.append(
                (
                    node.children[slot],
                    [step, *steps],
                    [step.digests(), *sibling_digests],
                )
            )


def copy_path(node: Node, path: Iterable[Step]) -> list[Node]:
    """Rebuild `path` with `node` at the bottom and return its nodes up to the new root. All other nodes are shared."""
    new_nodes = [node]
    for slot, siblings in path:
        new_nodes.append(Node.over((*siblings[:slot], new_nodes[-1], *siblings[slot:])))
    return new_nodes


def compute_root_from_proof(
    leaf: str, slots: Sequence[int], siblings: Sequence[str]
) -> str:
    """Compute the root digest from a leaf and its inclusion proof. Compare to a trusted root to verify a document."""
    return copy_path(Node(leaf), map(Step.parse, slots, siblings))[-1].digest

"""A persistent binary Merkle tree: updating a leaf copies one path and shares all other nodes.

Digests are lowercase hex SHA-256. A node's digest is the hash of its children's concatenated
digests. The last node of a level may have a single child.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

# The (left, right) sibling digests concatenated with a node's digest to compute its parent's.
ProofStep = tuple[str, str]


class Node(NamedTuple):
    """A tree node. Leaves and pruned (digest-only) subtrees have no children."""

    digest: str
    children: tuple[Node, ...] = ()


def _build_parent(children: Sequence[Node]) -> Node:
    concatenated = "".join([child.digest for child in children])
    return Node(sha256(concatenated.encode()).hexdigest(), tuple(children))


class HashTree(NamedTuple):
    """A Merkle tree over one block of leaves.

    The bits of ``first`` encode the path from ``root`` to the block's first leaf.
    """

    root: Node
    height: int
    first: int = 0

    @classmethod
    def over(cls, digests: Sequence[str], height: int) -> HashTree:
        """Build a tree from leaf digests. ``height`` must be large enough to give a single root."""
        level = [Node(digest) for digest in digests]
        for _ in range(height):
            level = [_build_parent(level[i : i + 2]) for i in range(0, len(level), 2)]
        (root,) = level
        return cls(root, height)

    def under(self, proof_steps: Sequence[ProofStep]) -> HashTree:
        """Embed this tree in a larger one, following ``proof_steps`` up to the new root."""
        root, height, first_leaf = self
        for left, right in proof_steps:
            root = _build_parent(
                [node for node in (Node(left), root, Node(right)) if node.digest]
            )
            first_leaf |= bool(left) << height
            height += 1
        return HashTree(root, height, first_leaf)

    def _descent(self, leaf_index: int) -> Iterator[tuple[Node, int]]:
        """Yield a leaf's ancestors top-down, each with the index of the next child on the path."""
        node = self.root
        for level in reversed(range(self.height)):
            side = (self.first + leaf_index) >> level & 1
            yield node, side
            node = node.children[side]

    def proof(self, leaf_index: int) -> list[ProofStep]:
        """Return a leaf's inclusion proof, bottom-up. Missing siblings are empty strings."""
        steps = []
        for node, side in self._descent(leaf_index):
            sibling = node.children[1 - side].digest if len(node.children) == 2 else ""
            steps.append((sibling, "") if side else ("", sibling))
        return steps[::-1]

    def ancestors(self, leaf_index: int) -> list[str]:
        """Return the digests of a leaf's ancestors, bottom-up."""
        return [node.digest for node, _ in self._descent(leaf_index)][::-1]

    def with_leaf(self, leaf_index: int, digest: str) -> HashTree:
        """Return a new tree with one leaf replaced, rebuilding only that leaf's ancestors."""
        updated = Node(digest)
        for node, side in reversed(list(self._descent(leaf_index))):
            updated = _build_parent(
                (*node.children[:side], updated, *node.children[side + 1 :])
            )
        return HashTree(updated, self.height, self.first)

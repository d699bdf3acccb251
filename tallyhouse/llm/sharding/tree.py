"""AVL tree with O(log n) ceiling lookup (the smallest key greater than or equal to a bound)."""

from typing import NamedTuple

Key = tuple[int, ...]


class _Node(NamedTuple):
    left: "_Node | None"
    key: Key
    right: "_Node | None"
    height: int


class BalancedTree:
    """An ordered set of keys."""

    def __init__(self):
        self._root = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Key) -> None:
        self._root = _insert(self._root, key)

    def take_at_least(self, lower_bound: Key) -> Key | None:
        """Remove and return the smallest key >= ``lower_bound``, or return None if there is no such key."""
        key, self._root = _pop_ceiling(self._root, lower_bound)
        return key

    def take_largest(self) -> Key:
        node = self._root
        while node.right:
            node = node.right
        return self.take_at_least(node.key)


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: Key, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: Key, right: _Node | None) -> _Node:
    """Build a node from subtrees whose heights differ by at most 2, rotating so that they differ by at most 1."""
    balance_factor = _height(left) - _height(right)
    if balance_factor > 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _make_node(outer, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if balance_factor < -1:
        outer, inner = right.right, right.left
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), right.key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, outer),
        )
    return _make_node(left, key, right)


def _insert(node: _Node | None, key: Key) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop_ceiling(
    node: _Node | None, lower_bound: Key
) -> tuple[Key | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < lower_bound:
        ceiling, right = _pop_ceiling(node.right, lower_bound)
        return ceiling, _rebalance(node.left, node.key, right)
    ceiling, left = _pop_ceiling(node.left, lower_bound)
    if ceiling is not None:
        return ceiling, _rebalance(left, node.key, node.right)
    successor, right = _pop_ceiling(node.right, lower_bound)
    return node.key, left if successor is None else _rebalance(left, successor, right)

"""Size limits for arrays, tasks and broadcasts.

These limits only control how work is partitioned; they do not change exact results or models. ``TILE_ROWS`` also
sets the bucket size of the approximate vector search, so it affects which pairs are missed, but not how many.
Operators read the limits at call time; override them to tune for unusual executor sizes.
"""

# Maximum rows in a narrow table that is broadcast without runtime size statistics.
BROADCAST_ROWS = 1_000_000

# Maximum length of a matrix row that is packed into a single array.
ARRAY_CELLS = 10_000

# Maximum matrix cells per NumPy task.
BLOCK_CELLS = 8_000_000

# Maximum ratings that a factor model hash-partitions into blocks without co-locating similar users.
SCATTERED_CELLS = 1_000_000

# Maximum rows per key sorted in a single task.
SORTED_ROWS = 250_000

# Maximum rows on either side of a tile, within which every left row is paired with every right row.
TILE_ROWS = 2_000

# Maximum rows per key, such as a duplicate group, that a single task pairs with other rows.
TASK_COPIES = 200

# A graph is contracted to at most this many edges; a single task then labels the remaining components.
REMAINING_EDGES = 200_000

# Maximum item factors broadcast per pass of the recommendation search.
SHORTLIST_ITEMS = 200_000

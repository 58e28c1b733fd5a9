"""Training-data preparation for language models, on Spark.

Each module holds one operator: document quality rules, packing, repeated-text
removal, token-count rollups, near-duplicate groups, main-text extraction from
web pages, nearest-neighbour search, chat formatting and sampled subword
segmentation. Nothing else in the library imports this subpackage.
"""

"""tidewire: a Spark-native feed-ranking analytics engine.

Impression logs and an article catalog become click-through features; a tree
ranker and a dense click network score them; rankings, evaluation metrics and
service monitoring reports are DataFrame operators. Batch jobs live in
``tidewire.plans`` and continuous jobs in ``tidewire.streaming``.
"""

__version__ = "0.1.0"

"""Labels of command filter rule actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule action codes and their labels: 9 accept, 0 reject, 2 review. Any
# other code is treated as accept; its Chinese label reads "unknown".
ACTION_LABELS = {9: "accept", 0: "reject", 2: "review"}
ACTION_LABELS_CN = {9: "允许", 0: "拒绝", 2: "复核"}
OTHER_ACTION_LABEL = "accept"
OTHER_ACTION_LABEL_CN = "未知"


def _label(action: Column, labels: dict[int, str], other: str) -> Column:
    expr = None
    for code, text in labels.items():
        expr = (F.when(action == code, F.lit(text)) if expr is None
                else expr.when(action == code, F.lit(text)))
    return expr.otherwise(F.lit(other))


def action_label(action: Column | str) -> Column:
    action = F.col(action) if isinstance(action, str) else action
    return _label(action, ACTION_LABELS, OTHER_ACTION_LABEL)


def action_label_cn(action: Column | str) -> Column:
    action = F.col(action) if isinstance(action, str) else action
    return _label(action, ACTION_LABELS_CN, OTHER_ACTION_LABEL_CN)

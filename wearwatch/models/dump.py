"""Serialize and parse models in the text dump format that boosting libraries use for logistic tree ensembles.

    booster[0]:
    0:[volt_mean24<231.5] yes=1,no=2,missing=1,gain=812.4,cover=150.25
    1:leaf=-1.9,cover=120.0
    2:leaf=1.4,cover=30.25

Features are referenced by name or by their index in the feature vector (``f0`` to ``f35``).
"""

from pyspark.sql import DataFrame

from wearwatch.operators.frames import aggregate
from wearwatch.schema import FEATURES, MODEL_SUFFIX

_NUMBER_PATTERN = r"[-+.0-9eE]+"
_SPLIT_PATTERN = (
    rf"\[\w+<{_NUMBER_PATTERN}\] yes=\d+,no=\d+,missing=\d+,gain={_NUMBER_PATTERN}"
)
_NODE_LINE_PATTERN = (
    rf"\d+:(?:{_SPLIT_PATTERN}|leaf={_NUMBER_PATTERN}),cover={_NUMBER_PATTERN}"
)
_TREE_HEADER_PATTERN = r"booster\[\d+\]:?"


def to_dump_files(models: DataFrame) -> DataFrame:
    """Serialize each model as (file_name, file_text). A trailing blank line keeps Spark from skipping empty models."""
    node_line = """concat(n.node, ':', coalesce(
                  concat('leaf=', n.leaf),
                  concat('[', n.feature, '<', n.threshold, '] yes=', n.yes_node, ',no=', n.no_node,
                         ',missing=', n.missing_node, ',gain=', n.gain)), ',cover=', n.cover, '\\n')"""
    header = "if(n.node = 0, concat('booster[', n.tree, ']:\\n'), '')"
    text = f"array_join(transform(sort_array(flatten(collect_list(nodes))), n -> concat({header}, {node_line})), '')"
    model_files = models.selectExpr(
        f"concat(machine, '{MODEL_SUFFIX}') AS file_name", "nodes"
    )
    return aggregate(
        model_files, ["file_name"], {"file_text": f"concat({text}, '\\n')"}
    )


def from_dump_files(files: DataFrame) -> DataFrame:
    """Parse (file_name, file_text) rows into (file_name, nodes). Text in any other format fails the job."""

    def extract_number(prefix: str, data_type: str) -> str:
        return f"cast(nullif(regexp_extract(line, r'{prefix}({_NUMBER_PATTERN})', 1), '') AS {data_type})"

    parse_error = "raise_error(concat(file_name, ' is not a text dump of trees with gain and cover'))"
    feature_aliases = ", ".join(
        f"'{name}', '{name}', 'f{index}', '{name}'"
        for index, name in enumerate(FEATURES)
    )
    feature = rf"coalesce(map({feature_aliases})[regexp_extract(line, r'\[(\w+)<', 1)], {parse_error})"
    fields = {
        "tree": "tree",
        "node": extract_number("^", "int"),
        "feature": f"if(contains(line, '['), {feature}, NULL)",
        "threshold": extract_number("<", "float"),
        **{
            f"{branch}_node": extract_number(f"{branch}=", "int")
            for branch in ("yes", "no", "missing")
        },
        **{
            name: extract_number(f"{name}=", "double")
            for name in ("leaf", "gain", "cover")
        },
    }
    node = (
        "named_struct("
        + ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
        + ")"
    )
    trees = f"filter(split(file_text, r'{_TREE_HEADER_PATTERN}'), (text, place) -> place > 0)"
    tree_nodes = f"transform(regexp_extract_all(text, r'{_NODE_LINE_PATTERN}', 0), line -> {node})"
    is_dump = rf"file_text RLIKE r'\A\s*+(?:{_TREE_HEADER_PATTERN}\s++(?:{_NODE_LINE_PATTERN}\s*+)++)*+\z'"
    nodes = f"if({is_dump}, flatten(transform({trees}, (text, tree) -> {tree_nodes})), {parse_error})"
    return files.selectExpr("file_name", f"{nodes} AS nodes")

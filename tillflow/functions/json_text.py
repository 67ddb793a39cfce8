"""Parse arbitrary standard JSON with Spark's parser.

The parser rejects an entire value if it contains an oversized number, string or field name, or is
nested too deeply. Options lift the first two limits; ``truncate_json`` handles the others before parsing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.columns import bind_once, trunc_div

_NO_LIMIT = str(2**31 - 1)
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}

# Variants are built recursively, so keep nesting well below the parser's limit of 1,000 levels.
MAX_DEPTH = 200

# The parser limits field names to 50,000 UTF-16 code units, and a character may need two.
MAX_NAME_CHARS = 25_000

# All quantifiers are possessive, so matching runs in linear time without growing the stack.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
_CHARACTER_PATTERN = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_NAME_OR_STRING_PATTERN = rf'(?s)("{_CHARACTER_PATTERN}{{{MAX_NAME_CHARS}}}+){_CHARACTER_PATTERN}++("\s*+:)|({_STRING_PATTERN})'
_BRACKET_SEGMENT_PATTERN = rf'(?s).(?:[^\[\]{{}}"]++|{_STRING_PATTERN})*+'


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse standard JSON, rejecting the non-standard syntax that Spark accepts by default."""
    return F.from_json(text, schema, _JSON_OPTIONS)


def truncate_json(text: Column) -> Column:
    """Empty the objects and arrays at ``MAX_DEPTH`` and truncate field names to ``MAX_NAME_CHARS``.

    Removed content is validated first, so invalid JSON either stays invalid or becomes null.
    """

    def limit_depth(json_str: Column) -> Column:
        segments = F.regexp_extract_all(
            F.concat(F.lit(" "), json_str), F.lit(_BRACKET_SEGMENT_PATTERN), 0
        )
        may_exceed_depth = F.regexp_count(json_str, F.lit(r"[\[{]")) > MAX_DEPTH
        return F.when(
            may_exceed_depth,
            bind_once(bind_once(segments, _split_by_depth), _get_validated_top_layer),
        ).otherwise(json_str)

    truncated_text = F.regexp_replace(text, _LONG_NAME_OR_STRING_PATTERN, "$1$2$3")
    return bind_once(truncated_text, limit_depth)


def _split_by_depth(segments: Column) -> Column:
    """Split JSON into (layer, at, text) structs wherever its depth crosses a multiple of ``MAX_DEPTH``.

    Every segment except the first starts with a bracket. The bracket at a split point is included on
    both sides, so each container moved to the next layer leaves an empty one as a placeholder.
    """

    def get_bracket(index: Column) -> Column:
        return F.substring(F.get(segments, index), 1, 1)

    def build_split_point(index: Column, layer: Column, prefix: str) -> Column:
        return F.struct(
            index.alias("at"), layer.alias("layer"), F.lit(prefix).alias("lead")
        )

    def find_split_points(brackets: str, is_opening: bool) -> Column:
        def split_if_boundary(index: Column, n_preceding: Column) -> Column:
            balance = 2 * (n_preceding + 1) - index
            depth_inside, depth_after = (
                (balance, balance) if is_opening else (1 - balance, -balance)
            )
            is_boundary = (depth_inside > 0) & (depth_inside % MAX_DEPTH == 0)
            return F.when(
                is_boundary,
                build_split_point(
                    index, trunc_div(depth_after, MAX_DEPTH), "," if is_opening else ""
                ),
            )

        bracket_indices = F.filter(
            F.sequence(F.lit(0), F.size(segments) - 1),
            lambda index: get_bracket(index).isin(*brackets),
        )
        return F.array_compact(F.transform(bracket_indices, split_if_boundary))

    def build_pieces(split_points: Column) -> Column:
        def build_piece(start: Column, split_index: Column) -> Column:
            end = F.coalesce(
                F.get(split_points, split_index + 1)["at"], F.size(segments)
            )
            body = F.slice(segments, start["at"] + 1, end - start["at"])
            text = F.concat_ws("", start["lead"], body, get_bracket(end))
            return F.struct(
                start["layer"].alias("layer"),
                start["at"].alias("at"),
                text.alias("text"),
            )

        return F.transform(split_points, build_piece)

    initial_split = F.array(build_split_point(F.lit(0), F.lit(0).cast("long"), ""))
    return bind_once(
        F.sort_array(
            F.concat(
                initial_split,
                find_split_points("[{", True),
                find_split_points("]}", False),
            )
        ),
        build_pieces,
    )


def _get_validated_top_layer(pieces: Column) -> Column:
    """Return the outermost layer if the deeper layers' containers form a valid JSON array, else null."""
    top_pieces = F.filter(pieces, lambda piece: piece["layer"] == 0)
    nested_pieces = F.sort_array(F.filter(pieces, lambda piece: piece["layer"] > 0))
    nested_json = F.concat_ws("", F.lit("[0"), nested_pieces["text"], F.lit("]"))
    return F.when(
        parse_strict_json(nested_json, "array<string>").isNotNull(),
        F.array_join(top_pieces["text"], ""),
    )

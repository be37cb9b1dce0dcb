"""DuckDB SQL fragments shared across queries. Fragments that return rows are parenthesised subqueries."""

from tapcast.schema import COUNT_FEATURES, COUNT_COLUMNS, FEATURES

CLICK_COLUMN_LIST = "ip, app, device, os, channel, click_time, is_attributed"
FEATURE_LIST = ", ".join(FEATURES)
COUNT_LIST = ", ".join(COUNT_COLUMNS)
USABLE_PREDICATE = (
    " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
    + " AND is_attributed IN (0, 1)"
)


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def parse_integer(text: str, data_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS {data_type}) END"


def parse_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d [0-2]\d:[0-5]\d:[0-5]\d"
    is_valid_format = (
        f"regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_valid_format} THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"


def with_time_features(clicks: str) -> str:
    return f"(SELECT *, (dayofweek(click_time) + 1)::INT AS day_of_week, hour(click_time)::INT AS hour FROM {clicks})"


def with_features(clicks: str, *scope: str) -> str:
    count_exprs = [
        f"CASE WHEN {' AND '.join(f'{key} IS NOT NULL' for key in feature.keys)} "
        f"THEN count({'channel' if feature.needs_channel else '*'}) "
        f"OVER (PARTITION BY {', '.join([*scope, *feature.keys])}) END AS {feature.name}"
        for feature in COUNT_FEATURES
    ]
    return f"(SELECT *, {', '.join(count_exprs)} FROM {with_time_features(clicks)})"


def count_by_key(clicks: str) -> str:
    count_queries = [
        f"SELECT '{feature.name}' AS feature, ip, {'hour' if feature.code else -1} AS hour, "
        f"{feature.code or -1} AS code, count({'channel' if feature.needs_channel else '*'}) AS click_count "
        f"FROM keyed WHERE {' AND '.join(f'keyed.{key} IS NOT NULL' for key in feature.keys)} GROUP BY ALL"
        for feature in COUNT_FEATURES
    ]
    return f"(WITH keyed AS {with_time_features(clicks)} {' UNION ALL '.join(count_queries)})"


def numbered(clicks: str) -> str:
    order_by = ", ".join(
        f"{name} NULLS FIRST"
        for name in "click_time ip app device os channel is_attributed".split()
    )
    return (
        f"(SELECT row_number() OVER (ORDER BY {order_by}) AS row_num, * FROM {clicks})"
    )


def split(clicks: str) -> str:
    return f"""(
        SELECT CASE WHEN row_num <= 50 * count(*) OVER () // 78 THEN 'train'
                    WHEN row_num <= 70 * count(*) OVER () // 78 THEN 'gap' ELSE 'test' END AS dataset,
               * EXCLUDE (row_num)
        FROM {numbered(clicks)})"""


def decode_messages(messages: str) -> str:
    return f"""(
        SELECT *, CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
                       WHEN cells IS NULL THEN 'encoding'
                       WHEN len(cells) <> 7 THEN 'field_count'
                       WHEN list_count([click_id, ip, app, device, os, channel]) < 6 THEN 'integer'
                       WHEN click_time IS NULL THEN 'time' END AS reason
        FROM (SELECT *, {parse_integer("cells[1]", "BIGINT")} AS click_id, {parse_integer("cells[2]")} AS ip,
                     {parse_integer("cells[3]")} AS app, {parse_integer("cells[4]")} AS device, {parse_integer("cells[5]")} AS os,
                     {parse_integer("cells[6]")} AS channel, {parse_timestamp("cells[7]")} AS click_time
              FROM (SELECT *, [trim(cell, ' ') FOR cell IN string_split(try(decode(payload)), ',')] AS cells
                    FROM {messages})))"""


def margin(**overrides: str) -> str:
    """Build the log-odds expression from a click's features and a logistic model's columns."""
    terms = [
        f"weights[list_position(feature_names, '{name}')] * {overrides.get(name, name)}"
        for name in FEATURES
    ]
    return f"(intercept + {' + '.join(terms)})"


def score_logistic(clicks: str, models: str) -> str:
    return f"(SELECT clicks.*, model_version, {margin()} AS score FROM {clicks} AS clicks, {models})"


def score_forest(clicks: str) -> str:
    feature_value = (
        "CASE node.feature "
        + " ".join(f"WHEN '{name}' THEN {name}" for name in FEATURES)
        + " END"
    )
    return f"""(
        WITH RECURSIVE walkers AS MATERIALIZED (SELECT row_number() OVER () AS walker, * FROM {clicks}),
        places AS (SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes) AS node FROM forest_trees),
        walk(walker, tree_id, place) AS (
            SELECT walker, tree_id, 0 FROM walkers, forest_trees
            WHERE {" AND ".join(f"{name} IS NOT NULL" for name in FEATURES)}
            UNION ALL
            SELECT walker, tree_id, CASE WHEN {feature_value} <= node.threshold THEN node.left_node ELSE node.right_node END
            FROM walk JOIN places USING (tree_id, place) JOIN walkers USING (walker) WHERE node.feature IS NOT NULL),
        votes AS (
            SELECT walker, avg(node.positive_share) AS probability
            FROM walk JOIN places USING (tree_id, place) WHERE node.feature IS NULL GROUP BY walker)
        SELECT * EXCLUDE (walker), (probability > 0.5)::INT AS prediction
        FROM walkers LEFT JOIN votes USING (walker))"""


def rank_sum_auc(rows: str, group_by: str) -> str:
    """Compute the ROC-AUC of `score` with the Mann-Whitney rank sum, giving ties their mean rank."""
    return f"""(
        SELECT {group_by}, count(*) FILTER (is_attributed = 1) AS positives,
               count(*) FILTER (is_attributed = 0) AS negatives,
               (sum(mean_rank * is_attributed) - positives * (positives + 1) / 2)
                   / nullif(positives * negatives, 0) AS roc_auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                        + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mean_rank FROM {rows})
        GROUP BY {group_by})"""


CLICKS = f"(SELECT ip, app, device, os, channel, {to_utc('click_time')} AS click_time, is_attributed FROM ad_clicks)"
CLICKS_WITH_FEATURES = with_features(CLICKS)
USABLE_CLICKS = f"(SELECT * FROM {CLICKS_WITH_FEATURES} WHERE {USABLE_PREDICATE})"
USABLE_SPLIT = f"(SELECT * FROM {split(CLICKS_WITH_FEATURES)} WHERE {USABLE_PREDICATE})"
CURRENT_MODEL = "(SELECT * FROM logistic_models ORDER BY model_version DESC LIMIT 1)"

DECODED_MESSAGES = decode_messages(
    f"(SELECT * REPLACE ({to_utc('sent_at')} AS sent_at) FROM click_messages)"
)
VALID_MESSAGES = f"(SELECT * EXCLUDE (cells, payload, reason) FROM {DECODED_MESSAGES} WHERE reason IS NULL)"
POLL_FEATURES = with_features(VALID_MESSAGES, "poll_id")

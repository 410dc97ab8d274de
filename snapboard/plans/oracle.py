"""Reference SQL (DuckDB dialect) stating what the competition queries return.

Each constant is one query's result written as plain SQL over the stored
tables, registered as views under their table names (``poll_history``,
``registrations``, ...), with the default parameters of the Spark jobs in
``snapboard.plans.queries``. Tests run the SQL in DuckDB and compare it with
the Spark job row by row. The SQL says *what* is computed; it is written for
clarity (correlated subqueries, single-node windows), not for scale.
"""

from __future__ import annotations

# Competition window and default clocks, as UTC literals.
EVENT_START = "TIMESTAMPTZ '2026-07-15 16:00:00+00'"
EVENT_END = "TIMESTAMPTZ '2026-07-16 17:30:00+00'"
FINAL_AS_OF = "TIMESTAMPTZ '2026-07-17 00:00:00+00'"
GAINS_WINDOW_END = "TIMESTAMPTZ '2026-07-16 10:00:00+00'"
GAINS_WINDOW_START = "TIMESTAMPTZ '2026-07-16 09:00:00+00'"

# Python's str.strip white space: \s, vertical tab, the Unicode separators,
# the four ASCII information separators and NEL.
_WS = r"[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _guild_key(expr: str) -> str:
    # strip, lower-case, then fold the sharp s and the final sigma
    return f"coalesce(replace(replace(lower({_strip(expr)}), 'ß', 'ss'), 'ς', 'σ'), '')"


_BASELINE = f"""
baseline AS (
  SELECT * FROM poll_history
  WHERE timestamp = (SELECT min(timestamp) FROM poll_history
                     WHERE timestamp BETWEEN {EVENT_START} AND {EVENT_END})
)"""

_END_STATE = f"""
end_state AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY discord_id, ei_name ORDER BY timestamp DESC) AS rn
    FROM poll_history WHERE timestamp <= {EVENT_END})
  WHERE rn = 1
)"""

_DELTAS = """
deltas AS (
  SELECT e.discord_id, e.ei_name, e.discord_name,
    b.soul_eggs AS se_start, e.soul_eggs AS se_end, e.soul_eggs - b.soul_eggs AS se_gain,
    b.earnings_bonus AS eb_start, e.earnings_bonus AS eb_end, e.earnings_bonus - b.earnings_bonus AS eb_gain,
    b.prophecy_eggs AS pe_start, e.prophecy_eggs AS pe_end, e.prophecy_eggs - b.prophecy_eggs AS pe_gain,
    b.truth_eggs AS te_start, e.truth_eggs AS te_end, e.truth_eggs - b.truth_eggs AS te_gain,
    b.mer AS mer_start, e.mer AS mer_end, e.mer - b.mer AS mer_gain,
    b.num_prestiges AS prestiges_start, e.num_prestiges AS prestiges_end,
    e.num_prestiges - b.num_prestiges AS prestiges_gain
  FROM baseline b JOIN end_state e ON b.discord_id = e.discord_id AND b.ei_name = e.ei_name
)"""

_FACTORED = """
factored AS (
  SELECT *,
    CASE WHEN se_start = 0 THEN 0.0 ELSE round_even(se_gain / se_start * 100 * 100, 0) / 100 END AS se_gain_pct,
    CASE WHEN eb_start = 0 THEN 0.0 ELSE round_even(eb_gain / eb_start * 100 * 100, 0) / 100 END AS eb_gain_pct,
    (SELECT max(eb_start) FROM deltas) AS max_eb,
    CASE WHEN eb_end = 0 THEN eb_start ELSE (eb_start + eb_end) / 2 END AS avg_eb
  FROM deltas
),
with_factor AS (
  SELECT *, CASE WHEN avg_eb <> 0
    THEN round_even(pow(max_eb / avg_eb, 0.235) * 1000, 0) / 1000 END AS fair_factor
  FROM factored
),
raw_scores AS (
  SELECT *, round_even(se_gain * fair_factor / 1e18, 0) AS raw_score FROM with_factor
),
scores AS (
  SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, discord_id, ei_name) AS INTEGER) AS rank,
    discord_id, ei_name, discord_name, se_start, se_end, se_gain, eb_start, eb_end, eb_gain,
    pe_start, pe_end, pe_gain, te_start, te_end, te_gain, mer_start, mer_end, mer_gain,
    prestiges_start, prestiges_end, prestiges_gain, se_gain_pct, eb_gain_pct, fair_factor, score
  FROM (SELECT *, CASE WHEN abs(raw_score) < 9.2e18 THEN CAST(raw_score AS BIGINT) END AS score
        FROM raw_scores)
)"""

_MATCHES = """
cand AS (SELECT discord_id, ei_name, rank, lower(ei_name) AS lname FROM scores),
regs AS (
  SELECT discord_id AS reg_discord_id, ei_name AS reg_ei_name, guild, registered_at,
    lower(ei_name) AS reg_lname FROM registrations
),
tiers AS (
  SELECT r.*,
    (SELECT min(rank) FROM cand c WHERE c.discord_id = r.reg_discord_id AND c.lname = r.reg_lname) AS x_rank,
    (SELECT count(*) FROM cand c WHERE c.discord_id = r.reg_discord_id) AS o_n,
    (SELECT min(rank) FROM cand c WHERE c.discord_id = r.reg_discord_id) AS o_rank,
    (SELECT count(*) FROM cand c WHERE c.lname = r.reg_lname) AS n_n,
    (SELECT min(rank) FROM cand c WHERE c.lname = r.reg_lname) AS n_rank
  FROM regs r
),
statused AS (
  SELECT *,
    CASE WHEN x_rank IS NOT NULL THEN 'exact' WHEN o_n = 1 THEN 'sole_account'
         WHEN o_n > 1 THEN 'ambiguous_owner' WHEN n_n = 1 THEN 'name_only' ELSE 'not_found' END AS match_status
  FROM tiers
),
matched AS (
  SELECT s.reg_discord_id, s.reg_ei_name, s.guild, s.registered_at, s.match_status,
    c.discord_id, c.ei_name, c.rank
  FROM statused s LEFT JOIN cand c ON c.rank = CASE s.match_status
    WHEN 'exact' THEN s.x_rank WHEN 'sole_account' THEN s.o_rank WHEN 'name_only' THEN s.n_rank END
),
matches AS (
  SELECT m.*, CASE WHEN m.discord_id IS NOT NULL THEN count(*) OVER (PARTITION BY m.discord_id, m.ei_name) END AS claims
  FROM matched m
)"""

_OPEN_BOARD = """
chosen AS (
  SELECT discord_id, ei_name, guild FROM (
    SELECT *, row_number() OVER (PARTITION BY discord_id, ei_name
      ORDER BY registered_at DESC, reg_discord_id DESC, reg_ei_name DESC) AS rn
    FROM matches WHERE discord_id IS NOT NULL)
  WHERE rn = 1
),
open_board AS (
  SELECT s.*, coalesce(c.guild, '') AS guild
  FROM scores s LEFT JOIN chosen c ON s.discord_id = c.discord_id AND s.ei_name = c.ei_name
)"""

_COMPETITORS = """
claimed AS (
  SELECT s.* EXCLUDE (rank), m.guild
  FROM scores s JOIN matches m ON s.discord_id = m.discord_id AND s.ei_name = m.ei_name
  UNION ALL
  SELECT s.* EXCLUDE (rank), '' AS guild FROM scores s
  WHERE (SELECT count(*) FROM registrations) = 0
),
competitor_board AS (
  SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, discord_id, ei_name, guild) AS INTEGER) AS rank,
    * FROM claimed
),
active AS (SELECT * FROM competitor_board WHERE prestiges_gain > 0)"""

_BOARD_CTES = ",".join([_BASELINE, _END_STATE, _DELTAS, _FACTORED, _MATCHES, _OPEN_BOARD])


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


LATEST_SNAPSHOT_SQL = f"""
SELECT *, row_number() OVER (ORDER BY soul_eggs DESC, discord_id, ei_name) AS pos
FROM poll_history
WHERE timestamp = (SELECT max(timestamp) FROM poll_history WHERE timestamp <= {FINAL_AS_OF})
"""

SNAPSHOT_AS_OF_SQL = _with(_END_STATE) + " SELECT * FROM end_state"

END_STATE_SQL = SNAPSHOT_AS_OF_SQL

BASELINE_FREEZE_SQL = _with(_BASELINE) + " SELECT * FROM baseline"

PHASE_TAG_SQL = f"""
SELECT timestamp,
  CASE WHEN timestamp < {EVENT_START} THEN 'pre' WHEN timestamp <= {EVENT_END} THEN 'live' ELSE 'post' END AS phase,
  count(*) AS accounts
FROM poll_history GROUP BY timestamp
"""

DATA_FRESHNESS_SQL = f"""
SELECT 'post' AS phase, max(timestamp) AS last_poll FROM poll_history WHERE timestamp <= {FINAL_AS_OF}
"""

HISTORY_RANGE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY timestamp, discord_id, ei_name) AS pos
FROM poll_history
WHERE timestamp BETWEEN {EVENT_START} AND TIMESTAMPTZ '2026-07-16 06:00:00+00'
"""

BASELINE_END_JOIN_SQL = _with(_BASELINE, _END_STATE) + """
SELECT e.discord_id, e.ei_name, e.discord_name, b.timestamp AS start_ts, e.timestamp AS end_ts,
  b.soul_eggs AS se_start, e.soul_eggs AS se_end, b.earnings_bonus AS eb_start, e.earnings_bonus AS eb_end
FROM baseline b JOIN end_state e ON b.discord_id = e.discord_id AND b.ei_name = e.ei_name
"""

METRIC_DELTAS_SQL = _with(_BASELINE, _END_STATE, _DELTAS) + " SELECT * FROM deltas"

GROWTH_PCT_SQL = _with(_BASELINE, _END_STATE, _DELTAS, _FACTORED) + """
SELECT discord_id, ei_name, se_gain_pct, eb_gain_pct FROM factored
"""

FAIR_FACTOR_SQL = _with(_BASELINE, _END_STATE, _DELTAS, _FACTORED) + """
SELECT discord_id, ei_name, max_eb, avg_eb, fair_factor FROM with_factor
"""

PLAYER_SCORES_SQL = _with(_BASELINE, _END_STATE, _DELTAS, _FACTORED) + " SELECT * FROM scores"

REGISTRATION_MATCH_SQL = _with(_BASELINE, _END_STATE, _DELTAS, _FACTORED, _MATCHES) + """
SELECT reg_discord_id, reg_ei_name, guild, registered_at, match_status, discord_id, ei_name, rank, claims
FROM matches
"""

OPEN_BOARD_SQL = "WITH " + _BOARD_CTES + " SELECT * FROM open_board"

COMPETITOR_BOARD_SQL = "WITH " + _BOARD_CTES + "," + _COMPETITORS + " SELECT * FROM competitor_board"

_GUILD_MEMBERS = f"""
members AS (
  SELECT *, {_guild_key('guild')} AS guild_key, {_strip('guild')} AS spelling,
    coalesce(score, 0) AS score0
  FROM open_board WHERE {_guild_key('guild')} <> ''
),
spellings AS (
  SELECT guild_key, spelling, row_number() OVER (PARTITION BY guild_key ORDER BY count(*) DESC, spelling) AS rn
  FROM members GROUP BY guild_key, spelling
),
means AS (SELECT guild_key, count(*) AS member_count, avg(score0) AS mean_score FROM members GROUP BY guild_key),
actives AS (
  SELECT m.guild_key, any_value(g.member_count) AS member_count, any_value(g.mean_score) AS mean_score,
    count(*) FILTER (WHERE m.score0 > 0.05 * g.mean_score) AS above
  FROM members m JOIN means g USING (guild_key) GROUP BY m.guild_key
),
guild_active AS (
  SELECT guild_key, member_count, mean_score,
    CASE WHEN above = 0 THEN member_count ELSE above END AS active_members
  FROM actives
),
standings AS (
  SELECT CAST(row_number() OVER (ORDER BY guild_score DESC, guild_key) AS INTEGER) AS rank, *
  FROM (
    SELECT a.guild_key, s.spelling AS guild, a.member_count, a.active_members,
      sum(coalesce(m.se_start, 0)) AS se_start, sum(coalesce(m.eb_start, 0)) AS eb_start,
      sum(coalesce(m.se_gain, 0)) AS se_gain, sum(coalesce(m.eb_gain, 0)) AS eb_gain,
      CAST(sum(m.score0) AS BIGINT) AS sum_score,
      CAST(round_even(sum(m.score0) / pow(a.active_members, 0.5), 0) AS BIGINT) AS guild_score
    FROM members m JOIN guild_active a USING (guild_key)
    JOIN spellings s ON s.guild_key = a.guild_key AND s.rn = 1
    GROUP BY a.guild_key, s.spelling, a.member_count, a.active_members)
)"""

GUILD_STANDINGS_SQL = "WITH " + _BOARD_CTES + "," + _GUILD_MEMBERS + """
SELECT rank, guild_key, guild, member_count, active_members, se_start, eb_start, se_gain, eb_gain,
  sum_score, guild_score FROM standings
"""

GUILD_ACTIVE_MEMBERS_SQL = "WITH " + _BOARD_CTES + "," + _GUILD_MEMBERS + """
SELECT guild_key, member_count, mean_score, active_members FROM guild_active
"""

GUILD_DISPLAY_NAME_SQL = "WITH " + _BOARD_CTES + "," + _GUILD_MEMBERS + """
SELECT guild_key, spelling AS guild FROM spellings WHERE rn = 1
"""

GUILD_NORMALIZE_SQL = f"""
SELECT discord_id, ei_name, guild, {_guild_key('guild')} AS guild_key
FROM registrations WHERE {_guild_key('guild')} <> ''
"""

GUILD_ROSTER_SQL = "WITH " + _BOARD_CTES + "," + _GUILD_MEMBERS + """
SELECT m.guild_key, s.rank AS guild_rank, s.guild_score, s.active_members,
  CAST(row_number() OVER (PARTITION BY m.guild_key ORDER BY m.score DESC NULLS LAST, m.discord_id, m.ei_name)
       AS INTEGER) AS pos,
  m.discord_id, m.ei_name, m.score,
  CAST(round_even(m.score / pow(s.active_members, 0.5), 0) AS BIGINT) AS contribution
FROM members m JOIN standings s USING (guild_key)
"""

MER_VS_SCORE_SQL = "WITH " + _BOARD_CTES + f"""
SELECT discord_id, ei_name, mer_end AS mer, score,
  CASE WHEN {_strip('guild')} = '' THEN 'Unregistered' ELSE guild END AS guild
FROM open_board
"""

FINAL_LEADERBOARD_SQL = "WITH " + _BOARD_CTES + """
SELECT rank, discord_id, ei_name, discord_name, guild, se_start, se_end, se_gain, score
FROM open_board WHERE rank <= 50
"""

_WINDOW_GAINS = f"""
window_rows AS (
  SELECT * FROM poll_history WHERE timestamp BETWEEN {GAINS_WINDOW_START} AND {GAINS_WINDOW_END}
),
window_gains AS (
  SELECT discord_id, ei_name,
    arg_max(discord_name, timestamp) AS discord_name,
    arg_max(soul_eggs, timestamp) - arg_min(soul_eggs, timestamp) AS se_gain,
    arg_min(rank, timestamp) AS rank_start, arg_max(rank, timestamp) AS rank_end,
    arg_min(mer, timestamp) AS mer_start, arg_max(mer, timestamp) AS mer_end,
    arg_min(soul_eggs, timestamp) AS se_start, arg_max(soul_eggs, timestamp) AS se_end
  FROM window_rows GROUP BY discord_id, ei_name
)"""

WINDOW_GAINS_SQL = _with(_WINDOW_GAINS) + " SELECT * FROM window_gains"

TOP_GAINERS_SQL = _with(_WINDOW_GAINS) + """
SELECT CAST(row_number() OVER (ORDER BY se_gain DESC, discord_id, ei_name) AS INTEGER) AS pos, *
FROM window_gains WHERE se_gain >= 1e18
ORDER BY pos LIMIT 50
"""

_SCORE_HISTORY = f"""
event_polls AS (SELECT * FROM poll_history WHERE timestamp BETWEEN {EVENT_START} AND {EVENT_END}),
hist_scored AS (
  SELECT p.timestamp, p.discord_id, p.ei_name,
    p.soul_eggs - b.soul_eggs AS se_gain, p.earnings_bonus - b.earnings_bonus AS eb_gain,
    CAST(p.num_prestiges - b.num_prestiges AS INTEGER) AS prestiges,
    (SELECT max(earnings_bonus) FROM baseline) AS max_eb,
    CASE WHEN p.earnings_bonus = 0 THEN b.earnings_bonus
         ELSE (b.earnings_bonus + p.earnings_bonus) / 2 END AS avg_eb
  FROM event_polls p JOIN baseline b ON p.discord_id = b.discord_id AND p.ei_name = b.ei_name
),
hist_raw AS (
  SELECT *, round_even(se_gain * (CASE WHEN avg_eb <> 0
      THEN round_even(pow(max_eb / avg_eb, 0.235) * 1000, 0) / 1000 END) / 1e18, 0) AS raw_score
  FROM hist_scored
),
score_history AS (
  SELECT timestamp, discord_id, ei_name, se_gain, eb_gain, prestiges, score,
    CAST(rank() OVER (PARTITION BY timestamp ORDER BY score DESC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT *, CASE WHEN abs(raw_score) < 9.2e18 THEN CAST(raw_score AS BIGINT) END AS score FROM hist_raw)
)"""

SCORE_HISTORY_SQL = _with(_BASELINE, _SCORE_HISTORY) + " SELECT * FROM score_history"

RANK_HISTORY_SQL = _with(_BASELINE, _SCORE_HISTORY) + """
SELECT timestamp, discord_id, ei_name, score, rank FROM score_history
"""

HISTORY_WITH_GUILD_SQL = "WITH " + _BOARD_CTES + "," + _SCORE_HISTORY + """
SELECT h.timestamp, h.discord_id, h.ei_name, coalesce(o.guild, '') AS guild,
  h.se_gain, h.eb_gain, h.prestiges, h.score, h.rank
FROM score_history h LEFT JOIN open_board o ON h.discord_id = o.discord_id AND h.ei_name = o.ei_name
"""

PLAYER_SERIES_SQL = _with(_BASELINE, _SCORE_HISTORY) + """
SELECT p.discord_id, p.ei_name, p.timestamp, strftime(p.timestamp, '%d/%m %H:%M') AS label,
  p.soul_eggs, p.earnings_bonus, p.mer, h.rank
FROM event_polls p LEFT JOIN score_history h
  ON p.timestamp = h.timestamp AND p.discord_id = h.discord_id AND p.ei_name = h.ei_name
"""

_RECAP_BASE = "WITH " + _BOARD_CTES + "," + _COMPETITORS

GAIN_GINI_SQL = _RECAP_BASE + """,
xs AS (SELECT greatest(se_gain, 0) AS x, row_number() OVER (ORDER BY greatest(se_gain, 0)) AS i FROM active),
agg AS (SELECT count(*) AS n, sum(x) AS t, sum(i * x) AS ix FROM xs)
SELECT n, CASE WHEN n = 0 OR coalesce(t, 0) = 0 THEN 0.0 ELSE (2 * ix - (n + 1) * t) / (n * t) END AS gini
FROM agg
"""

TOP_SHARE_SQL = _RECAP_BASE + """,
xs AS (SELECT greatest(se_gain, 0) AS x, row_number() OVER (ORDER BY greatest(se_gain, 0) DESC) AS i FROM active),
n AS (SELECT count(*) AS n, sum(x) AS t FROM xs),
ks AS (SELECT p AS pct, CAST(greatest(1, floor(n * p)) AS BIGINT) AS k, n, t
       FROM n, (VALUES (0.05), (0.10)) v(p) WHERE n > 0)
SELECT CAST(pct AS DOUBLE) AS pct, k,
  CASE WHEN t = 0 THEN 0.0 ELSE (SELECT sum(x) FROM xs WHERE i <= k) / t * 100 END AS share
FROM ks
"""

LORENZ_CURVE_SQL = _RECAP_BASE + """,
xs AS (
  SELECT greatest(se_gain, 0) AS x,
    row_number() OVER (ORDER BY greatest(se_gain, 0), discord_id, ei_name, guild) AS i FROM active
),
tot AS (SELECT count(*) AS n, sum(x) AS t FROM xs)
SELECT i, CASE WHEN n = 1 THEN 0.0 ELSE 100.0 * (i - 1) / (n - 1) END AS x_pct,
  100.0 * i / n AS x_pct_conv,
  sum(x) OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / t * 100 AS y
FROM xs, tot WHERE t > 0
"""


def _category(population: str, value: str) -> str:
    return _RECAP_BASE + f"""
SELECT CAST(row_number() OVER (ORDER BY v DESC, discord_id, ei_name, guild) AS INTEGER) AS pos,
  discord_id, ei_name, guild, v AS value
FROM (SELECT *, CAST({value} AS DOUBLE) AS v FROM {population})
ORDER BY pos LIMIT 12
"""


TOP_TOTAL_GAIN_SQL = _category("active", "se_gain")
TOP_PRESTIGES_SQL = _category("active", "prestiges_gain")
TOP_EFFICIENCY_SQL = _category("active", "se_gain / prestiges_gain")
TOP_TE_GAIN_SQL = _category("competitor_board WHERE te_gain > 0", "te_gain")
TOP_GROWTH_PCT_SQL = _category("active WHERE se_start > 0", "se_gain_pct")

HIDDEN_GEM_SQL = _RECAP_BASE + """,
q AS (SELECT greatest(1, quantile_cont(prestiges_gain, 0.25)) AS threshold FROM active)
SELECT discord_id, ei_name, guild, threshold, se_gain / prestiges_gain AS value
FROM active, q WHERE prestiges_gain <= threshold
ORDER BY value DESC, discord_id, ei_name, guild LIMIT 1
"""

_FORWARD_FILL = f"""
hist_guild AS (
  SELECT h.*, coalesce(o.guild, '') AS guild
  FROM score_history h LEFT JOIN open_board o ON h.discord_id = o.discord_id AND h.ei_name = o.ei_name
),
series_members AS (
  SELECT *, {_guild_key('guild')} AS guild_key FROM hist_guild WHERE {_guild_key('guild')} <> ''
),
guild_polls AS (SELECT DISTINCT guild_key, timestamp FROM series_members),
first_seen AS (
  SELECT guild_key, discord_id, ei_name, min(timestamp) AS first_ts
  FROM series_members GROUP BY guild_key, discord_id, ei_name
),
fill_grid AS (
  SELECT p.guild_key, p.timestamp, f.discord_id, f.ei_name
  FROM guild_polls p JOIN first_seen f ON p.guild_key = f.guild_key AND p.timestamp >= f.first_ts
),
filled AS (
  SELECT g.guild_key, g.timestamp, g.discord_id, g.ei_name,
    m.se_gain, m.eb_gain, m.prestiges, m.score, m.timestamp = g.timestamp AS observed
  FROM fill_grid g ASOF JOIN series_members m
    ON g.guild_key = m.guild_key AND g.discord_id = m.discord_id AND g.ei_name = m.ei_name
   AND g.timestamp >= m.timestamp
),
guild_series AS (
  SELECT guild_key, timestamp, sum(se_gain) AS se_gain, sum(eb_gain) AS eb_gain, count(*) AS members,
    CAST(greatest(CASE WHEN count(*) FILTER (WHERE score > 0) = 0 THEN count(*)
                       ELSE count(*) FILTER (WHERE score > 0) END, 1) AS BIGINT) AS n,
    sum(coalesce(score, 0)) AS sum_score, CAST(sum(prestiges) AS BIGINT) AS prestiges
  FROM filled GROUP BY guild_key, timestamp
),
guild_series_scored AS (
  SELECT *, CAST(round_even(sum_score / pow(n, 0.5), 0) AS BIGINT) AS score FROM guild_series
)"""

_SERIES_BASE = "WITH " + _BOARD_CTES + "," + _GUILD_MEMBERS + "," + _SCORE_HISTORY + "," + _FORWARD_FILL

MEMBER_FORWARD_FILL_SQL = _SERIES_BASE + """
SELECT guild_key, timestamp, discord_id, ei_name, se_gain, eb_gain, prestiges, score, observed FROM filled
"""

GUILD_SERIES_SQL = _SERIES_BASE + """
SELECT guild_key, timestamp, se_gain, eb_gain, members, n, score FROM guild_series_scored
"""


def _race(value: str) -> str:
    return _SERIES_BASE + f"""
, axis AS (SELECT DISTINCT timestamp FROM score_history),
race_guilds AS (
  SELECT DISTINCT g.guild_key, s.rank AS guild_rank FROM guild_series g JOIN standings s USING (guild_key)
),
race_grid AS (SELECT r.guild_key, r.guild_rank, a.timestamp FROM race_guilds r, axis a)
SELECT r.guild_key, r.guild_rank, r.timestamp, CAST(coalesce(g.{value}, 0) AS BIGINT) AS {value}
FROM race_grid r ASOF LEFT JOIN guild_series_scored g
  ON r.guild_key = g.guild_key AND r.timestamp >= g.timestamp
"""


GUILD_SCORE_RACE_SQL = _race("score")
GUILD_PRESTIGE_RACE_SQL = _race("prestiges")

# the recap race scores members with the unrounded handicap
FINAL_SCORE_RACE_SQL = _SERIES_BASE.replace(
    "round_even(pow(max_eb / avg_eb, 0.235) * 1000, 0) / 1000 END) / 1e18",
    "pow(max_eb / avg_eb, 0.235) END) / 1e18",
) + """
SELECT g.guild_key, s.rank AS guild_rank, g.timestamp, g.score
FROM guild_series_scored g JOIN standings s USING (guild_key)
"""

PRE_EVENT_BOARD_SQL = """
WITH latest AS (
  SELECT * FROM poll_history
  WHERE timestamp = (SELECT max(timestamp) FROM poll_history
                     WHERE timestamp <= TIMESTAMPTZ '2026-07-15 12:00:00+00')
)
SELECT CAST(row_number() OVER (ORDER BY soul_eggs DESC, discord_id, ei_name) AS INTEGER) AS rank,
  discord_id, ei_name, discord_name,
  NULL::DOUBLE AS se_start, soul_eggs AS se_end, NULL::DOUBLE AS se_gain,
  NULL::DOUBLE AS eb_start, earnings_bonus AS eb_end, NULL::DOUBLE AS eb_gain,
  NULL::INTEGER AS pe_start, prophecy_eggs AS pe_end, NULL::INTEGER AS pe_gain,
  NULL::INTEGER AS te_start, truth_eggs AS te_end, NULL::INTEGER AS te_gain,
  NULL::DOUBLE AS mer_start, mer AS mer_end, NULL::DOUBLE AS mer_gain,
  NULL::INTEGER AS prestiges_start, num_prestiges AS prestiges_end, NULL::INTEGER AS prestiges_gain,
  NULL::DOUBLE AS se_gain_pct, NULL::DOUBLE AS eb_gain_pct, NULL::DOUBLE AS fair_factor,
  NULL::BIGINT AS score
FROM latest
"""

# at the default clock (after the end) the phase board is the open board
PHASE_BOARD_SQL = OPEN_BOARD_SQL

LEADERBOARD_SEARCH_SQL = "WITH " + _BOARD_CTES + """
SELECT * FROM open_board
WHERE contains(lower(concat_ws(' ', nullif(ei_name, ''), nullif(discord_name, ''), nullif(guild, ''))), 'ro')
"""

LEADERBOARD_SORT_SQL = "WITH " + _BOARD_CTES + """
SELECT *, CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, rank) AS INTEGER) AS pos FROM open_board
"""

_MOVE_ARROW = "CASE WHEN {b} > {a} THEN '↗' WHEN {b} < {a} THEN '↘' ELSE '→' END"


def _short_se(v: str) -> str:
    return (f"CASE WHEN {v} >= 1e21 THEN printf('%.2f', round_even({v} / 1e21 * 100, 0) / 100) || 's' "
            f"ELSE CAST(trunc({v} / 1e18) AS BIGINT)::VARCHAR || 'Q' END")


DISPLAY_GAINS_SQL = _with(_WINDOW_GAINS) + f""",
top AS (
  SELECT CAST(row_number() OVER (ORDER BY se_gain DESC, discord_id, ei_name) AS INTEGER) AS pos, *
  FROM window_gains WHERE se_gain >= 1e18 ORDER BY pos LIMIT 50
)
SELECT pos, discord_name, ei_name, {_short_se('se_start')} AS se_start, {_short_se('se_end')} AS se_end,
  {_short_se('se_gain')} AS se_gain,
  rank_start::VARCHAR || ' ' || ({_MOVE_ARROW.format(a='rank_end', b='rank_start')}) || ' ' || rank_end::VARCHAR
    AS rank_move,
  printf('%.3f', round_even(mer_start * 1000, 0) / 1000) || ' ' || ({_MOVE_ARROW.format(a='mer_start', b='mer_end')})
    || ' ' || printf('%.3f', round_even(mer_end * 1000, 0) / 1000) AS mer_move
FROM top
"""

ORACLE_SQL: dict[str, str] = {
    "latest_snapshot": LATEST_SNAPSHOT_SQL,
    "snapshot_as_of": SNAPSHOT_AS_OF_SQL,
    "end_state": END_STATE_SQL,
    "baseline_freeze": BASELINE_FREEZE_SQL,
    "phase_tag": PHASE_TAG_SQL,
    "data_freshness": DATA_FRESHNESS_SQL,
    "history_range": HISTORY_RANGE_SQL,
    "baseline_end_join": BASELINE_END_JOIN_SQL,
    "metric_deltas": METRIC_DELTAS_SQL,
    "growth_pct": GROWTH_PCT_SQL,
    "fair_factor": FAIR_FACTOR_SQL,
    "player_scores": PLAYER_SCORES_SQL,
    "registration_match": REGISTRATION_MATCH_SQL,
    "open_board": OPEN_BOARD_SQL,
    "competitor_board": COMPETITOR_BOARD_SQL,
    "guild_standings": GUILD_STANDINGS_SQL,
    "guild_active_members": GUILD_ACTIVE_MEMBERS_SQL,
    "guild_display_name": GUILD_DISPLAY_NAME_SQL,
    "guild_normalize": GUILD_NORMALIZE_SQL,
    "guild_roster": GUILD_ROSTER_SQL,
    "mer_vs_score": MER_VS_SCORE_SQL,
    "final_leaderboard": FINAL_LEADERBOARD_SQL,
    "window_gains": WINDOW_GAINS_SQL,
    "top_gainers": TOP_GAINERS_SQL,
    "score_history": SCORE_HISTORY_SQL,
    "rank_history": RANK_HISTORY_SQL,
    "history_with_guild": HISTORY_WITH_GUILD_SQL,
    "player_series": PLAYER_SERIES_SQL,
    "gain_gini": GAIN_GINI_SQL,
    "top_share": TOP_SHARE_SQL,
    "lorenz_curve": LORENZ_CURVE_SQL,
    "top_total_gain": TOP_TOTAL_GAIN_SQL,
    "top_prestiges": TOP_PRESTIGES_SQL,
    "top_efficiency": TOP_EFFICIENCY_SQL,
    "top_te_gain": TOP_TE_GAIN_SQL,
    "top_growth_pct": TOP_GROWTH_PCT_SQL,
    "hidden_gem": HIDDEN_GEM_SQL,
    "member_forward_fill": MEMBER_FORWARD_FILL_SQL,
    "guild_series": GUILD_SERIES_SQL,
    "guild_score_race": GUILD_SCORE_RACE_SQL,
    "guild_prestige_race": GUILD_PRESTIGE_RACE_SQL,
    "final_score_race": FINAL_SCORE_RACE_SQL,
    "pre_event_board": PRE_EVENT_BOARD_SQL,
    "phase_board": PHASE_BOARD_SQL,
    "display_gains": DISPLAY_GAINS_SQL,
}

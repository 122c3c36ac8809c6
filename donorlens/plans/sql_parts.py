"""DuckDB SQL fragments shared across plans."""

VALID_VISITS_CTE = "usable AS (SELECT * FROM visits WHERE donor_id IS NOT NULL AND visit_date IS NOT NULL)"

DONOR_YEARS_CTE = f"""{VALID_VISITS_CTE},
donor_years AS (
    SELECT donor_id, year, n, min(year) OVER (PARTITION BY donor_id) AS first_year
    FROM (SELECT donor_id, year(visit_date)::INT AS year, count(*) AS n FROM usable GROUP BY ALL))"""

AGE_BANDS_CTE = """bands AS (
    SELECT i::INT AS position, CASE i WHEN 1 THEN 17 ELSE 15 + 5 * i END AS low,
           CASE i WHEN 15 THEN 99 ELSE 19 + 5 * i END AS high,
           CASE i WHEN 15 THEN '90+' ELSE low || '-' || high END AS age_group
    FROM range(1, 16) t(i))"""

DATED_DELIVERIES_CTE = """dated AS (
    SELECT DISTINCT feed_id, sha, files, try_strptime("commit".author.date, '%Y-%m-%dT%H:%M:%SZ') AS made_at
    FROM deliveries
    WHERE strftime(made_at, '%Y-%m-%dT%H:%M:%SZ') = "commit".author.date AND year(made_at) > 0)"""

LISTED_FILES_CTE = f"""{DATED_DELIVERIES_CTE},
listed AS (
    SELECT feed_id, sha, made_at, file.filename AS filename, file.raw_url AS raw_url
    FROM (SELECT *, unnest(files) AS file FROM dated) WHERE ends_with(file.filename, '.csv'))"""

CURRENT_FILES_CTE = f"""{LISTED_FILES_CTE},
versions AS (SELECT * FROM listed JOIN downloads USING (raw_url) WHERE status_code = 200),
current_files AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY feed_id, filename ORDER BY made_at DESC, sha DESC, raw_url DESC) = 1)"""

SAVED_PROGRESS_CTE = r"""saved AS (
    SELECT DISTINCT feed_id, regexp_replace(sha, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS sha
    FROM processed_deliveries)"""

FETCH_OUTCOMES_CTE = f"""{CURRENT_FILES_CTE}, {SAVED_PROGRESS_CTE},
outcomes AS (
    SELECT feed_id, sha, CASE WHEN saved.sha IS NOT NULL THEN 'processed'
                              WHEN made_at::DATE <> DATE '2025-01-27' THEN 'stale' ELSE 'fetched' END AS outcome
    FROM dated LEFT JOIN saved USING (feed_id, sha)
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY made_at DESC, sha DESC) = 1)"""

# DuckDB's JSON parser accepts trailing commas and NaN, so reject them explicitly outside string literals.
POLL_RESPONSES_CTE = r"""answers AS (
    SELECT poll_id, feed_id, polled_at, answer ->> '$[0].commit.author.date' AS made_text,
           CASE WHEN json_type(answer, '$[0].sha') = 'VARCHAR' THEN answer ->> '$[0].sha' END AS sha
    FROM (SELECT *, regexp_replace(response, '"([^"\\]|\\.)*"', '0', 'g') AS bare,
                 CASE WHEN json_valid(response) AND NOT regexp_matches(bare, '(?i),\s*[\]}]|nan|inf')
                      THEN response END AS answer
          FROM polls))"""


def build_tiers_cte(last_year: str) -> str:
    """Build the ``tiers`` CTE with each donor's ``tier`` and ``next_tier`` per year, from their first year onward."""
    return f"""{DONOR_YEARS_CTE},
every_year AS (
    SELECT donor_id, first_year, unnest(range(first_year, {last_year} + 1))::INT AS year
    FROM donor_years WHERE donor_years.year = first_year),
tiers AS (
    SELECT every_year.*,
           CASE WHEN n >= 6 THEN '6+' WHEN n >= 3 THEN '3-5' WHEN n >= 1 THEN '1-2' ELSE '0' END AS tier,
           lead(tier) OVER (PARTITION BY donor_id ORDER BY year) AS next_tier
    FROM every_year LEFT JOIN donor_years USING (donor_id, year))"""


def number(expr: str) -> str:
    """Build SQL that parses a finite decimal, ignoring surrounding spaces, or yields null if invalid."""
    cast_expr = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def whole_percent(numerator: str, denominator: str) -> str:
    """Build SQL for an integer percentage, rounded half to even, or 0 if the denominator is zero or null."""
    return (
        f"coalesce(round_even({numerator} / nullif({denominator}, 0) * 100, 0), 0)::INT"
    )


def split_csv_lines(body: str) -> str:
    """Build SQL that splits a CSV body into a list of non-empty lines."""
    return rf"regexp_extract_all(regexp_replace(coalesce({body}, ''), '^\x{{FEFF}}', ''), '[^\r\n]+')"


def split_csv_fields(line: str) -> str:
    """Build SQL that splits a CSV line into a list of unquoted fields."""
    return f"""list_transform(regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def build_parsed_lines_cte(files_query: str) -> str:
    """Build the ``parsed`` CTE from a query with the columns ``body``, ``place_column`` and ``amount_column``."""
    return f"""split_files AS (
    SELECT * EXCLUDE (body), {split_csv_lines("body")} AS lines, {split_csv_fields("lines[1]")} AS header FROM ({files_query})),
split_lines AS (
    SELECT *, {split_csv_fields("line")} AS fields
    FROM (SELECT * EXCLUDE (lines), unnest(lines[2:]) AS line, unnest(range(1, len(lines)))::INT AS line_no
          FROM split_files)),
parsed AS (
    SELECT *, fields[list_position(header, 'date')] AS date_text,
           nullif(fields[list_position(header, place_column)], '') AS place,
           fields[list_position(header, amount_column)] AS amount_text,
           try_strptime(date_text, '%Y-%m-%d')::DATE AS date,
           CASE WHEN NOT list_has_all(header, ['date', place_column, amount_column]) THEN 'header'
                WHEN len(fields) <> len(header) THEN 'fields'
                WHEN NOT coalesce(strftime(date, '%Y-%m-%d') = date_text AND year(date) > 0, false) THEN 'date'
                WHEN amount_column = 'daily' AND NOT regexp_full_match(amount_text, '(-?[0-9]{{1,9}})?')
                THEN 'number' END AS problem
    FROM split_lines)"""

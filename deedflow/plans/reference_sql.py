"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant computes what the job of the same purpose returns, over the input tables
registered as views under their table names.  Tests run both and compare.
"""

DEED_CATEGORY_SQL = """
SELECT d.row_seq, COALESCE(t.property_category, 'Other') AS property_category
FROM deeds d
LEFT JOIN (SELECT docname, property_category FROM deed_types WHERE property_category IN ('Sale', 'Lease')) t
  ON d.docname = t.docname
"""

TRANSACTION_TYPE_SQL = """
SELECT d.row_seq, t.transaction_type
FROM deeds d LEFT JOIN deed_types t ON d.docname = t.docname
"""

CURRENT_VILLAGE_SQL = """
SELECT village, row_seq, village_name_eng, present, project_location_lat, project_location_lng
FROM village_directory
WHERE village IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY village ORDER BY row_seq DESC) = 1
"""

ENGLISH_VILLAGE_SQL = f"""
WITH cur AS ({CURRENT_VILLAGE_SQL})
SELECT d.row_seq, COALESCE(c.present, c.village_name_eng) AS igr_village
FROM deeds d LEFT JOIN cur c ON d.areaname = c.village
"""

VILLAGE_COORDINATES_SQL = f"""
WITH cur AS ({CURRENT_VILLAGE_SQL})
SELECT d.row_seq, c.project_location_lat AS location_lat, c.project_location_lng AS location_lng
FROM deeds d LEFT JOIN cur c ON d.areaname = c.village
"""

OFFICE_CODE_SQL = """
WITH o AS (SELECT city, sro_name, min(sro_code) AS sro_code FROM sro_offices GROUP BY city, sro_name)
SELECT d.row_seq, o.sro_code
FROM deeds d LEFT JOIN o ON d.city = o.city AND d.sroname = o.sro_name
"""

LATEST_REVIEW_FIELDS_SQL = """
WITH r AS (
  SELECT row_seq,
    first(project_name ORDER BY reviewed_at DESC, correction_id DESC) FILTER (WHERE project_name IS NOT NULL) AS project_name,
    first(unit_no ORDER BY reviewed_at DESC, correction_id DESC) FILTER (WHERE unit_no IS NOT NULL) AS unit_no,
    first(property_type_raw ORDER BY reviewed_at DESC, correction_id DESC)
      FILTER (WHERE property_type_raw IS NOT NULL) AS property_type_raw,
    first(floor_no ORDER BY reviewed_at DESC, correction_id DESC) FILTER (WHERE floor_no IS NOT NULL) AS floor_no,
    first(net_carpet_area_sqmt ORDER BY reviewed_at DESC, correction_id DESC)
      FILTER (WHERE net_carpet_area_sqmt IS NOT NULL) AS net_carpet_area_sqmt,
    first(location ORDER BY reviewed_at DESC, correction_id DESC) FILTER (WHERE location IS NOT NULL) AS location
  FROM corrections GROUP BY row_seq)
SELECT d.row_seq, r.project_name, r.unit_no, r.property_type_raw, r.floor_no, r.net_carpet_area_sqmt, r.location,
       CASE WHEN r.row_seq IS NULL THEN 'No' ELSE 'Yes' END AS manual_processed
FROM deeds d LEFT JOIN r ON d.row_seq = r.row_seq
"""

COUNTING_REPLY_SQL = """
WITH r AS (SELECT DISTINCT * FROM model_replies),
n AS (SELECT row_seq, count(DISTINCT reply_id) AS attempts FROM r GROUP BY row_seq),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_seq ORDER BY (status = 'ok') DESC,
    CASE WHEN status = 'ok' THEN attempt ELSE 0 END DESC, replied_at DESC, reply_id DESC) AS rn
  FROM r)
SELECT ranked.row_seq, reply_id, attempt, status, reply, n.attempts
FROM ranked JOIN n ON ranked.row_seq = n.row_seq
WHERE rn = 1
"""

NONZERO_REGISTRY_SQL = """
SELECT "index", modified_project_name FROM projects
WHERE modified_project_name IS NULL OR trim(modified_project_name) <> '0'
"""

CURRENT_CACHE_SQL = """
SELECT api_call_input, row_seq, project_lat_x, project_lng_x FROM geocode_cache
QUALIFY row_number() OVER (PARTITION BY api_call_input ORDER BY (project_lat_x IS NOT NULL) DESC,
  (COALESCE(manually_corrected, '') = 'Yes') DESC, row_seq DESC) = 1
"""


def _rendered(column: str, month_first: bool = True) -> str:
    fmt = "%m/%d/%Y" if month_first else "%d/%m/%Y"
    return (f"CASE WHEN regexp_matches({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"AND try_strptime({column}, '%Y-%m-%d') IS NOT NULL "
            f"THEN strftime(try_strptime({column}, '%Y-%m-%d'), '{fmt}') ELSE {column} END")


RENDERED_DATES_SQL = f"""
SELECT row_seq, {_rendered('registrationdate')} AS registrationdate, {_rendered('dateofexecution')} AS dateofexecution
FROM deeds
"""

TRANSACTION_PERIOD_SQL = f"""
WITH r AS (SELECT row_seq, regexp_replace(trim({_rendered('registrationdate')}),
                 '\\s+[0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?(\\.[0-9]+)?$', '') AS t FROM deeds),
p AS (SELECT row_seq, CASE WHEN regexp_matches(t, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN
        try_strptime(printf('%04d-%02d-%02d', split_part(t, '/', 3)::INT, split_part(t, '/', 2)::INT,
                            split_part(t, '/', 1)::INT), '%Y-%m-%d')::DATE END AS d FROM r)
SELECT row_seq, d AS transaction_date, year(d)::INT AS year,
       CASE WHEN d IS NOT NULL THEN 'Q' || quarter(d) || '-' || year(d) END AS quarter
FROM p
"""

USABLE_DEEDS_SQL = """
SELECT * FROM deeds WHERE propertydescription IS NOT NULL
"""

BUYER_PINCODE_SQL = """
SELECT row_seq,
  NULLIF(regexp_extract(' ' || translate(purchaserparty, '०१२३४५६७८९', '0123456789') || ' ',
                        '[^0-9]([0-9]{6})[^0-9]', 1), '')::BIGINT AS buyer_pincode
FROM deeds
"""

CACHE_HEALTH_SQL = """
SELECT api_call_input,
       CASE WHEN count(*) FILTER (located AND manually_corrected = 'Yes') > 0 THEN 'corrected'
            WHEN count(*) FILTER (located) > 0 THEN 'hit' ELSE 'miss' END AS state,
       count(*) AS cached_rows
FROM (SELECT *, project_lat_x IS NOT NULL AND NOT isnan(project_lat_x) AS located FROM geocode_cache)
GROUP BY api_call_input
"""

REVIEWER_WORKLOAD_SQL = """
SELECT reviewer_id, count(*) AS corrections, count(DISTINCT row_seq) AS deeds,
       CAST(count(project_name) + count(unit_no) + count(property_type_raw) + count(floor_no)
            + count(net_carpet_area_sqmt) + count(location) AS BIGINT) AS fields
FROM corrections LEFT JOIN correction_reviewers USING (correction_id)
GROUP BY reviewer_id
"""

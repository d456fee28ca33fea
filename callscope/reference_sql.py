"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

It derives the enriched call table from the raw lines relationally (unnest
fields, join the header mapping, pivot), independently of the Spark binding
plan, and states each report on top. The test suite runs it over the same
Parquet tables, registered as views named ``export_files``, ``call_records``
and ``dialer_vocabulary``, and compares results with the Spark jobs.
"""

from __future__ import annotations

# Unicode white space for RE2: \s only covers ASCII blanks.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _r1(x: str) -> str:
    return f"(round_even(({x}) * 10, 0) / 10)::DOUBLE"


def _pct(num: str, den: str) -> str:
    return f"(({num})::DOUBLE / NULLIF({den}, 0) * 100)"


_DATE_PARTS = {
    "primary": (r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$", 3, 2, 1, 4, 5, 6),
    "f1": (r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$", 3, 2, 1, 4, 5, 0),
    "f2": (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 2, 1, 0, 0, 0),
    "f3": (r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$", 3, 2, 1, 4, 5, 6),
    "f4": (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", 1, 2, 3, 4, 5, 6),
}


def _parse(kind: str, s: str = "s") -> str:
    rx, *groups = _DATE_PARTS[kind]

    def part(g: int) -> str:
        return "0" if g == 0 else f"TRY_CAST(regexp_extract({s}, '{rx}', {g}) AS INTEGER)"

    args = ", ".join(part(g) for g in groups)
    return f"CASE WHEN regexp_matches({s}, '{rx}') THEN try(make_timestamp({args})) END"


CALLS_CTE = f"""
files AS (
  SELECT file_id, path, CAST(modified_at AS TIMESTAMP) AS modified_at, size_bytes, encoding, header,
         string_split(path, '/') AS segs
  FROM export_files),
seg AS (SELECT file_id, unnest(segs) AS s, unnest(range(1, len(segs) + 1)) AS i FROM files),
month_terms AS (SELECT DISTINCT term FROM dialer_vocabulary WHERE kind = 'month_folder'),
segagg AS (
  SELECT seg.file_id,
         arg_max(seg.s, seg.i) FILTER (WHERE regexp_full_match(seg.s, '[0-9]{{4}}')) AS ano_pasta,
         arg_max(seg.s, seg.i) FILTER (WHERE mt.term IS NOT NULL) AS mes_pasta
  FROM seg LEFT JOIN month_terms mt ON lower(seg.s) = mt.term
  GROUP BY seg.file_id),
manifest AS (
  SELECT f.file_id, f.path, cf.maps_to AS campanha, g.ano_pasta, g.mes_pasta,
         f.segs[-1] AS arquivo_origem, f.modified_at, f.size_bytes, f.encoding, f.header
  FROM files f
  JOIN dialer_vocabulary cf ON cf.kind = 'campaign_folder' AND cf.term = f.segs[1]
  JOIN segagg g ON g.file_id = f.file_id
  WHERE ends_with(f.segs[-1], '.csv')),
hdr AS (
  SELECT file_id, unnest(header) AS raw_name, unnest(range(1, len(header) + 1)) AS position
  FROM manifest WHERE header IS NOT NULL),
hmap AS (
  SELECT h.file_id, h.position::INTEGER AS position, h.raw_name, h.clean_name, a.maps_to AS canonical
  FROM (SELECT *, {_strip("regexp_replace(raw_name, '^\\x{FEFF}', '')")} AS clean_name FROM hdr) h
  LEFT JOIN dialer_vocabulary a ON a.kind = 'header_alias' AND a.term = h.clean_name),
fileflags AS (
  SELECT m.file_id,
         coalesce(bool_or(h.canonical = 'data_ligacao'), false) AS has_date,
         coalesce(bool_or(h.canonical = 'numero'), false) AS has_phone
  FROM manifest m LEFT JOIN hmap h ON h.file_id = m.file_id GROUP BY m.file_id),
lines AS (
  SELECT row_number() OVER () AS rid, r.file_id, r.line_no, r.fields,
         len(r.fields) AS n_fields, coalesce(len(m.header), 0) AS n_header
  FROM call_records r JOIN manifest m ON m.file_id = r.file_id),
tokens AS (SELECT term FROM dialer_vocabulary WHERE kind = 'null_token'),
cells AS (
  SELECT l.rid, h.canonical, h.position, l.fields[h.position] AS raw
  FROM lines l JOIN hmap h ON h.file_id = l.file_id AND h.canonical IS NOT NULL
  WHERE l.n_fields <= l.n_header),
vals AS (
  SELECT c.rid, c.canonical, arg_min(c.raw, c.position) FILTER (WHERE c.raw IS NOT NULL AND t.term IS NULL) AS v
  FROM cells c LEFT JOIN tokens t ON t.term = c.raw
  GROUP BY c.rid, c.canonical),
bound AS (
  SELECT l.rid, l.file_id, l.line_no,
         max(v) FILTER (WHERE canonical = 'numero') AS numero,
         max(v) FILTER (WHERE canonical = 'mailing') AS mailing,
         max(v) FILTER (WHERE canonical = 'operador') AS operador,
         max(v) FILTER (WHERE canonical = 'texto_integracao') AS texto_integracao,
         max(v) FILTER (WHERE canonical = 'finalizado') AS finalizado,
         max(v) FILTER (WHERE canonical = 'status') AS status,
         max(v) FILTER (WHERE canonical = 'classificacao') AS classificacao,
         max(v) FILTER (WHERE canonical = 'subclassificacao') AS subclassificacao,
         max(v) FILTER (WHERE canonical = 'data_ligacao') AS data_ligacao
  FROM lines l LEFT JOIN vals ON vals.rid = l.rid
  WHERE l.n_fields <= l.n_header
  GROUP BY l.rid, l.file_id, l.line_no),
parsed AS (
  SELECT b.*, {_parse("primary")} AS p0,
         coalesce({_parse("f1")}, {_parse("f2")}, {_parse("f3")}, {_parse("f4")}) AS p1
  FROM (SELECT *, regexp_replace({_strip("data_ligacao")}, '{_WS}+', ' ', 'g') AS s FROM bound) b),
anyp AS (SELECT file_id, bool_or(p0 IS NOT NULL) AS any_primary FROM parsed GROUP BY file_id),
calls_t AS (
  SELECT p.*, m.campanha, m.ano_pasta, m.mes_pasta, m.arquivo_origem, m.modified_at, ff.has_date, ff.has_phone,
         CASE WHEN ff.has_date AND NOT a.any_primary THEN p.p1 ELSE p.p0 END AS data_ligacao_datetime
  FROM parsed p JOIN manifest m ON m.file_id = p.file_id JOIN fileflags ff ON ff.file_id = p.file_id
  JOIN anyp a ON a.file_id = p.file_id),
calls AS (
  SELECT rid, file_id, line_no, numero, mailing, operador, texto_integracao, finalizado, status, classificacao,
         subclassificacao, data_ligacao, data_ligacao_datetime,
         CAST(data_ligacao_datetime AS DATE) AS data_ligacao_data,
         hour(data_ligacao_datetime)::INTEGER AS hora_ligacao,
         CASE WHEN NOT has_date THEN NULL
              WHEN hour(data_ligacao_datetime) BETWEEN 8 AND 11 THEN 'Manhã (8-11)'
              WHEN hour(data_ligacao_datetime) BETWEEN 12 AND 17 THEN 'Tarde (12-17)'
              ELSE 'Fora do expediente' END AS faixa_horaria,
         CASE WHEN has_phone THEN substr(regexp_replace(coalesce(numero, ''), '[^0-9]', '', 'g'), 1, 2) END AS ddd,
         campanha, ano_pasta, mes_pasta, arquivo_origem, coalesce(subclassificacao, '') AS tabulacao, modified_at
  FROM calls_t),
flags AS (
  SELECT c.*, {_strip("c.tabulacao")} AS t, upper({_strip("c.tabulacao")}) AS tu
  FROM calls c WHERE c.data_ligacao_data IS NOT NULL),
flags2 AS (
  SELECT f.*, f.t NOT IN ('', '-') AS valida,
         (f.t NOT IN ('', '-')) AND EXISTS (
           SELECT 1 FROM dialer_vocabulary v WHERE v.kind = 'positive' AND contains(f.tu, v.term)) AS pos,
         f.t = '' OR f.tu IN (SELECT term FROM dialer_vocabulary WHERE kind = 'unclassified') AS nao_classificada,
         f.tu IN (SELECT term FROM dialer_vocabulary WHERE kind = 'follow_up') AS follow_up
  FROM flags f),
definedness AS (
  SELECT count(*) FILTER (WHERE pos) > 0 AND count(*) FILTER (WHERE valida AND NOT pos) > 0 AS defined
  FROM flags2),
labelled AS (
  SELECT f.*, CASE WHEN d.defined THEN f.pos::INTEGER END AS y
  FROM flags2 f, definedness d)
"""


def _with(select: str) -> str:
    return f"WITH {CALLS_CTE}\n{select}"


_RATE = _r1(_pct("sum(y)", "count(*)"))

REFERENCE_SQL: dict[str, str] = {
    "export_manifest": _with(
        "SELECT file_id, path, campanha, ano_pasta, mes_pasta, arquivo_origem, modified_at, size_bytes FROM manifest"),
    "header_mapping_audit": _with(
        "SELECT file_id, position, raw_name, clean_name, canonical, "
        "canonical IS NOT NULL AND count(*) OVER (PARTITION BY file_id, canonical) > 1 AS collides FROM hmap"),
    "parse_export_lines": _with(
        "SELECT file_id, line_no, numero, mailing, operador, texto_integracao, finalizado, status, "
        "classificacao, subclassificacao, data_ligacao FROM bound"),
    "quarantined_lines": _with(
        "SELECT file_id, line_no, n_fields::INTEGER AS n_fields, n_header::INTEGER AS n_header, fields "
        "FROM lines WHERE n_fields > n_header"),
    "load_calls": _with(
        "SELECT file_id, line_no, numero, mailing, operador, texto_integracao, finalizado, status, classificacao, "
        "subclassificacao, data_ligacao, data_ligacao_datetime, data_ligacao_data, hora_ligacao, faixa_horaria, "
        "ddd, campanha, ano_pasta, mes_pasta, arquivo_origem, tabulacao FROM calls"),
    "label_calls": _with(
        "SELECT file_id, line_no, campanha, ddd, operador, data_ligacao_data, hora_ligacao, tabulacao, y, "
        "nao_classificada, follow_up FROM labelled"),
    "label_definedness": _with(
        "SELECT count(*) AS n_calls, count(*) FILTER (WHERE valida) AS n_valid, "
        "count(*) FILTER (WHERE pos) AS n_positive, "
        "count(*) FILTER (WHERE pos) > 0 AND count(*) FILTER (WHERE pos) < count(*) FILTER (WHERE valida) AS defined "
        "FROM flags2"),
    "filter_calls": _with(
        "SELECT file_id, line_no, numero, operador, data_ligacao, data_ligacao_datetime, data_ligacao_data, "
        "hora_ligacao, faixa_horaria, ddd, campanha, tabulacao FROM calls "
        "WHERE data_ligacao_data BETWEEN DATE '2025-12-01' AND DATE '2026-01-31' "
        "AND campanha IN ('URA', (SELECT maps_to FROM dialer_vocabulary "
        "WHERE kind = 'campaign_folder' ORDER BY term_id LIMIT 1)) AND ddd IN ('11', '21')"),
    "valid_dispositions": _with(
        "SELECT file_id, line_no, campanha, ddd, data_ligacao_data, t AS tabulacao FROM labelled WHERE valida"),
    "business_hour_calls": _with(
        "SELECT file_id, line_no, campanha, ddd, data_ligacao_data, hora_ligacao, y FROM labelled "
        "WHERE hora_ligacao BETWEEN 8 AND 17"),
    "filter_domain": _with(
        "SELECT min(data_ligacao_data) AS min_date, max(data_ligacao_data) AS max_date, "
        "list_sort(list_distinct(list(campanha))) AS campanhas, list_sort(list_distinct(list(ddd))) AS ddds "
        "FROM calls"),
    "overview_kpis": _with(
        f"SELECT count(*) AS total_ligacoes, {_RATE} AS taxa_positiva, count(DISTINCT tabulacao) AS tabulacoes_distintas "
        "FROM labelled"),
    "hourly_volume": _with(
        "SELECT hora_ligacao, campanha, count(*) AS qtde FROM labelled WHERE hora_ligacao BETWEEN 8 AND 17 "
        "GROUP BY ALL"),
    "hourly_positive_rate": _with(
        f"SELECT hora_ligacao, {_RATE} AS taxa_positiva FROM labelled WHERE hora_ligacao BETWEEN 8 AND 17 "
        "GROUP BY ALL HAVING count(y) > 0"),
    "campaign_positive_rate": _with(
        f"SELECT campanha, {_RATE} AS taxa_positiva FROM labelled GROUP BY ALL HAVING count(y) > 0"),
    "area_code_positive_rate": _with(
        f"SELECT ddd, {_RATE} AS taxa_positiva FROM labelled WHERE ddd IS NOT NULL GROUP BY ALL HAVING count(y) > 0"),
    "area_campaign_rate": _with(
        f"SELECT ddd, campanha, {_RATE} AS taxa_positiva FROM labelled WHERE ddd IS NOT NULL "
        "GROUP BY ALL HAVING count(y) > 0"),
    "dispositions_by_campaign": _with(
        "SELECT campanha, t AS tabulacao, count(*) AS qtde FROM labelled WHERE valida GROUP BY ALL"),
    "dispositions_by_area_code": _with(
        "SELECT ddd, t AS tabulacao, count(*) AS qtde FROM labelled WHERE valida AND ddd IS NOT NULL GROUP BY ALL"),
    "daily_volume": _with(
        "SELECT data_ligacao_data, campanha, count(*) AS qtde FROM labelled GROUP BY ALL"),
    "daily_positive_rate": _with(
        f"SELECT data_ligacao_data, {_pct('sum(y)', 'count(*)')} AS taxa_positiva FROM labelled "
        "GROUP BY ALL HAVING count(y) > 0"),
    "dialed_volume_by_area_code": _with(
        "SELECT ddd, count(*) AS discado FROM labelled WHERE ddd IS NOT NULL GROUP BY ALL"),
    "dialed_volume_by_campaign_area_code": _with(
        "SELECT campanha, ddd, count(*) AS discado FROM labelled WHERE ddd IS NOT NULL GROUP BY ALL"),
    "agent_scorecard": _with(
        "SELECT operador, count(*) AS total_ligacoes, count(*) FILTER (WHERE nao_classificada) AS nao_classificadas, "
        f"{_r1(_pct('count(*) FILTER (WHERE nao_classificada)', 'count(*)'))} AS pct_nao_classificada, "
        f"{_RATE} AS pct_produtivas FROM labelled WHERE operador IS NOT NULL GROUP BY ALL"),
    "agent_campaign_scorecard": _with(
        "SELECT operador, campanha, count(*) AS total_ligacoes, "
        "count(*) FILTER (WHERE nao_classificada) AS nao_classificadas, "
        f"{_r1(_pct('count(*) FILTER (WHERE nao_classificada)', 'count(*)'))} AS pct_nao_classificada, "
        f"{_RATE} AS pct_produtivas FROM labelled WHERE operador IS NOT NULL GROUP BY ALL"),
    "agent_daily_scorecard": _with(
        "SELECT operador, data_ligacao_data, count(*) AS total_ligacoes, "
        "count(*) FILTER (WHERE nao_classificada) AS nao_classificadas, sum(y) AS n_positivas "
        "FROM labelled WHERE operador IS NOT NULL GROUP BY ALL"),
    "follow_up_rate": _with(
        "SELECT ddd, count(*) FILTER (WHERE follow_up) AS qtde_follow_up, count(*) AS discado, "
        f"{_r1(_pct('count(*) FILTER (WHERE follow_up)', 'count(*)'))} AS pct_sobre_discado "
        "FROM labelled WHERE ddd IS NOT NULL GROUP BY ALL HAVING count(*) FILTER (WHERE follow_up) > 0"),
    "follow_up_rate_by_campaign": _with(
        "SELECT campanha, ddd, count(*) FILTER (WHERE follow_up) AS qtde_follow_up, count(*) AS discado, "
        f"{_r1(_pct('count(*) FILTER (WHERE follow_up)', 'count(*)'))} AS pct_sobre_discado "
        "FROM labelled WHERE ddd IS NOT NULL GROUP BY ALL HAVING count(*) FILTER (WHERE follow_up) > 0"),
    "campaign_disposition_extremes": _with(
        "SELECT campanha, arg_min(tabulacao, (-qtde, tabulacao)) AS maior_tabulacao, max(qtde) AS qtde_maior, "
        "arg_min(tabulacao, (qtde, tabulacao)) AS menor_tabulacao, min(qtde) AS qtde_menor FROM ("
        "SELECT campanha, t AS tabulacao, count(*) AS qtde FROM labelled WHERE valida GROUP BY ALL) GROUP BY campanha"),
    "top_disposition_by_area_code": _with(
        "SELECT ddd, arg_min(tabulacao, (-qtde, tabulacao)) AS tabulacao, max(qtde) AS qtde FROM ("
        "SELECT ddd, t AS tabulacao, count(*) AS qtde FROM labelled WHERE valida AND ddd IS NOT NULL GROUP BY ALL) "
        "GROUP BY ddd"),
    "status_disposition_crosstab": _with(
        "SELECT status, classificacao, t AS tabulacao, count(*) AS n_calls, sum(y) AS n_positivas "
        "FROM labelled GROUP BY ALL"),
    "monthly_campaign_summary": _with(
        "SELECT campanha, date_trunc('month', data_ligacao_data)::DATE AS mes, count(*) AS n_calls, "
        "sum(y) AS n_positivas, count(*) FILTER (WHERE follow_up) AS n_follow_up, "
        "count(*) FILTER (WHERE nao_classificada) AS n_nao_classificadas, "
        f"{_RATE} AS taxa_positiva FROM labelled GROUP BY ALL"),
    "weekly_positive_rate": _with(
        "SELECT campanha, date_trunc('week', data_ligacao_data)::DATE AS semana, count(*) AS n_calls, "
        f"{_RATE} AS taxa_positiva FROM labelled GROUP BY ALL HAVING count(y) > 0"),
    "mailing_positive_rate": _with(
        f"SELECT campanha, mailing, count(*) AS n_calls, {_RATE} AS taxa_positiva FROM labelled "
        "WHERE mailing IS NOT NULL GROUP BY ALL"),
    "shift_positive_rate": _with(
        f"SELECT campanha, faixa_horaria, count(*) AS n_calls, {_RATE} AS taxa_positiva FROM labelled "
        "WHERE faixa_horaria IS NOT NULL GROUP BY ALL"),
    "campaign_hour_rate": _with(
        f"SELECT campanha, hora_ligacao, count(*) AS n_calls, {_RATE} AS taxa_positiva FROM labelled "
        "WHERE hora_ligacao BETWEEN 8 AND 17 GROUP BY ALL HAVING count(y) > 0"),
    "weekday_hour_volume": _with(
        "SELECT isodow(data_ligacao_data)::INTEGER AS dia_semana, hora_ligacao, count(*) AS n_calls, "
        "sum(y) AS n_positive FROM labelled GROUP BY ALL"),
    "best_time_to_call": _with(
        f"SELECT hora_ligacao, {_RATE} AS taxa_positiva FROM labelled WHERE hora_ligacao BETWEEN 8 AND 17 "
        "GROUP BY ALL HAVING count(y) > 0 ORDER BY taxa_positiva DESC, hora_ligacao LIMIT 1"),
    "best_campaign": _with(
        f"SELECT campanha, {_RATE} AS taxa_positiva FROM labelled GROUP BY ALL HAVING count(y) > 0 "
        "ORDER BY taxa_positiva DESC, campanha LIMIT 1"),
    "best_area_code": _with(
        f"SELECT ddd, {_RATE} AS taxa_positiva FROM labelled WHERE ddd IS NOT NULL GROUP BY ALL "
        "HAVING count(y) > 0 ORDER BY taxa_positiva DESC, ddd LIMIT 1"),
    "best_time_to_call_by_campaign": _with(
        "SELECT campanha, arg_min(hora_ligacao, (-taxa_positiva, hora_ligacao)) AS hora_ligacao, "
        "max(taxa_positiva) AS taxa_positiva, arg_min(n_calls, (-taxa_positiva, hora_ligacao)) AS n_calls FROM ("
        f"SELECT campanha, hora_ligacao, count(*) AS n_calls, {_RATE} AS taxa_positiva FROM labelled "
        "WHERE hora_ligacao BETWEEN 8 AND 17 GROUP BY ALL HAVING count(y) > 0) GROUP BY campanha"),
    "rank_follow_ups": _with(
        "SELECT row_number() OVER (ORDER BY qtde_follow_up DESC, ddd) AS rank, * FROM ("
        "SELECT ddd, count(*) FILTER (WHERE follow_up) AS qtde_follow_up, count(*) AS discado, "
        f"{_r1(_pct('count(*) FILTER (WHERE follow_up)', 'count(*)'))} AS pct_sobre_discado "
        "FROM labelled WHERE ddd IS NOT NULL GROUP BY ALL HAVING count(*) FILTER (WHERE follow_up) > 0)"),
    "daily_anomalies": _with(
        "SELECT data_ligacao_data, taxa_positiva, "
        f"{_r1('taxa_positiva - m')} AS desvio_da_media FROM ("
        "SELECT *, avg(taxa_positiva) OVER () AS m, stddev_samp(taxa_positiva) OVER () AS s, count(*) OVER () AS n "
        f"FROM (SELECT data_ligacao_data, {_pct('sum(y)', 'count(*)')} AS taxa_positiva FROM labelled "
        "GROUP BY ALL HAVING count(y) > 0)) "
        "WHERE n >= 5 AND s > 0 AND (taxa_positiva < m - 1.5 * s OR taxa_positiva > m + 1.5 * s)"),
    "daily_anomalies_by_campaign": _with(
        "SELECT campanha, data_ligacao_data, taxa_positiva, "
        f"{_r1('taxa_positiva - m')} AS desvio_da_media FROM ("
        "SELECT *, avg(taxa_positiva) OVER w AS m, stddev_samp(taxa_positiva) OVER w AS s, count(*) OVER w AS n "
        f"FROM (SELECT campanha, data_ligacao_data, {_pct('sum(y)', 'count(*)')} AS taxa_positiva FROM labelled "
        "GROUP BY ALL HAVING count(y) > 0) WINDOW w AS (PARTITION BY campanha)) "
        "WHERE n >= 5 AND s > 0 AND (taxa_positiva < m - 1.5 * s OR taxa_positiva > m + 1.5 * s)"),
    "rolling_7day_positive_rate": _with(
        "SELECT d.data_ligacao_data, sum(w.n) AS n_calls_7d, sum(w.p) AS n_positivas_7d, "
        f"{_pct('sum(w.p)', 'sum(w.n)')} AS taxa_7d FROM "
        "(SELECT data_ligacao_data, count(*) AS n, sum(y) AS p, count(y) AS ny FROM labelled GROUP BY ALL) d "
        "JOIN (SELECT data_ligacao_data, count(*) AS n, sum(y) AS p FROM labelled GROUP BY ALL) w "
        "ON w.data_ligacao_data BETWEEN d.data_ligacao_data - 6 AND d.data_ligacao_data "
        "WHERE d.ny > 0 GROUP BY d.data_ligacao_data"),
    "disposition_vocabulary_audit": _with(
        "SELECT tabulacao, tu AS normalizada, count(*) AS n_calls, any_value(valida) AS valida, "
        "any_value(pos) AS positiva, any_value(nao_classificada) AS nao_classificada, "
        "any_value(follow_up) AS follow_up, (count(*) OVER (PARTITION BY tu))::INTEGER AS n_variantes "
        "FROM labelled GROUP BY tabulacao, tu"),
    "agent_login_variants": _with(
        f"SELECT lower({_strip('operador')}) AS login, list_sort(list_distinct(list(operador))) AS variantes, "
        "count(*) AS n_calls FROM labelled WHERE operador IS NOT NULL GROUP BY 1 "
        "HAVING count(DISTINCT operador) >= 2"),
    "area_code_quality": _with(
        "SELECT ddd, count(*) AS n_calls, count(*)::DOUBLE / sum(count(*)) OVER () * 100 AS share, "
        "coalesce(regexp_full_match(ddd, '[1-9]{2}'), false) AS valido FROM labelled GROUP BY ddd"),
    "folder_date_mismatch": _with(
        "SELECT file_id, mes_pasta, ano_pasta, count(*) AS n_calls, "
        "count(*) FILTER (WHERE month(data_ligacao_data) <> mn OR "
        "(ano_pasta IS NOT NULL AND year(data_ligacao_data) <> ano_pasta::INTEGER)) AS n_fora, "
        "min(data_ligacao_data) AS first_date, max(data_ligacao_data) AS last_date FROM ("
        "SELECT *, CASE lower(mes_pasta) WHEN 'janeiro' THEN 1 WHEN 'fevereiro' THEN 2 WHEN 'marco' THEN 3 "
        "WHEN 'março' THEN 3 WHEN 'abril' THEN 4 WHEN 'maio' THEN 5 WHEN 'junho' THEN 6 WHEN 'julho' THEN 7 "
        "WHEN 'agosto' THEN 8 WHEN 'setembro' THEN 9 WHEN 'outubro' THEN 10 WHEN 'novembro' THEN 11 "
        "WHEN 'dezembro' THEN 12 END AS mn FROM labelled WHERE mes_pasta IS NOT NULL) GROUP BY ALL"),
    "export_arrival_lag": _with(
        "SELECT c.file_id, m.path, count(*) AS n_calls, min(c.data_ligacao_data) AS first_call_date, "
        "max(c.data_ligacao_data) AS last_call_date, m.modified_at, "
        "(CAST(m.modified_at AS DATE) - max(c.data_ligacao_data))::INTEGER AS lag_days, "
        "(max(c.data_ligacao_data) - min(c.data_ligacao_data))::INTEGER AS span_days "
        "FROM calls c JOIN manifest m ON m.file_id = c.file_id WHERE c.data_ligacao_data IS NOT NULL "
        "GROUP BY c.file_id, m.path, m.modified_at"),
    "export_file_triage": _with(
        "SELECT m.file_id, m.path, m.encoding, "
        "CASE WHEN m.header IS NULL THEN 'empty' WHEN coalesce(l.n_lines, 0) = 0 THEN 'header_only' ELSE 'ok' END "
        "AS status, coalesce(l.n_lines, 0) AS n_lines, coalesce(l.n_overlong, 0) AS n_overlong, "
        "coalesce(l.n_lines, 0) - coalesce(l.n_overlong, 0) AS n_loaded, coalesce(u.n_undated, 0) AS n_undated, "
        "coalesce(ff.has_date AND u.n_loaded > 0 AND NOT a.any_primary, false) AS fallback_format "
        "FROM manifest m "
        "LEFT JOIN (SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE n_fields > n_header) AS n_overlong "
        "FROM lines GROUP BY file_id) l ON l.file_id = m.file_id "
        "LEFT JOIN (SELECT file_id, count(*) AS n_loaded, count(*) FILTER (WHERE data_ligacao_datetime IS NULL) "
        "AS n_undated FROM calls GROUP BY file_id) u ON u.file_id = m.file_id "
        "LEFT JOIN anyp a ON a.file_id = m.file_id LEFT JOIN fileflags ff ON ff.file_id = m.file_id"),
    "repeat_dialed_numbers": _with(
        "SELECT telefone, count(*) AS n_calls, count(DISTINCT data_ligacao_data) AS n_dias, "
        "min(data_ligacao_datetime) AS primeira, max(data_ligacao_datetime) AS ultima, sum(y) AS n_positivas, "
        "list_sort(list_distinct(list(campanha))) AS campanhas FROM ("
        "SELECT *, CASE WHEN length(d1) IN (11, 12) AND starts_with(d1, '0') THEN substr(d1, 2) ELSE d1 END AS telefone "
        "FROM (SELECT *, CASE WHEN length(d0) IN (12, 13) AND starts_with(d0, '55') THEN substr(d0, 3) ELSE d0 END AS d1 "
        "FROM (SELECT *, regexp_replace(numero, '[^0-9]', '', 'g') AS d0 FROM labelled))) "
        "WHERE telefone IS NOT NULL AND telefone <> '' GROUP BY telefone HAVING count(*) >= 2"),
    "attempts_to_first_positive": _with(
        "SELECT telefone, count(*) AS n_calls, primeira_positiva, "
        "CASE WHEN primeira_positiva IS NOT NULL THEN 1 + count(*) FILTER (WHERE data_ligacao_datetime < primeira_positiva) END AS tentativas "
        "FROM (SELECT *, min(data_ligacao_datetime) FILTER (WHERE y = 1) OVER (PARTITION BY telefone) AS primeira_positiva, "
        "count(y) OVER (PARTITION BY telefone) AS ny FROM ("
        "SELECT *, CASE WHEN length(d1) IN (11, 12) AND starts_with(d1, '0') THEN substr(d1, 2) ELSE d1 END AS telefone "
        "FROM (SELECT *, CASE WHEN length(d0) IN (12, 13) AND starts_with(d0, '55') THEN substr(d0, 3) ELSE d0 END AS d1 "
        "FROM (SELECT *, regexp_replace(numero, '[^0-9]', '', 'g') AS d0 FROM labelled))) "
        "WHERE telefone IS NOT NULL AND telefone <> '') WHERE ny > 0 GROUP BY telefone, primeira_positiva"),
    "deduplicated_calls": _with(
        "SELECT k.file_id, k.line_no, campanha, numero, operador, data_ligacao, subclassificacao, "
        "k.data_ligacao_data, n_copias FROM (SELECT campanha, numero, operador, data_ligacao, subclassificacao, "
        "arg_min({'file_id': file_id, 'line_no': line_no, 'data_ligacao_data': data_ligacao_data}, "
        "(modified_at, file_id, line_no)) AS k, count(*) AS n_copias FROM calls GROUP BY ALL)"),
    "duplicate_call_report": _with(
        "SELECT c.file_id, count(*) AS n_rows, count(*) - count(DISTINCT c.line_no) AS n_linhas_repetidas, "
        "count(*) FILTER (WHERE k.kf <> c.file_id) AS n_copias_de_outros, "
        "coalesce(any_value(km.n), 0) AS n_mantidas FROM calls c "
        "JOIN (SELECT campanha, numero, operador, data_ligacao, subclassificacao, "
        "arg_min(file_id, (modified_at, file_id, line_no)) AS kf FROM calls GROUP BY ALL) k "
        "ON c.campanha IS NOT DISTINCT FROM k.campanha AND c.numero IS NOT DISTINCT FROM k.numero "
        "AND c.operador IS NOT DISTINCT FROM k.operador AND c.data_ligacao IS NOT DISTINCT FROM k.data_ligacao "
        "AND c.subclassificacao IS NOT DISTINCT FROM k.subclassificacao "
        "LEFT JOIN (SELECT kf, count(*) AS n FROM (SELECT arg_min(file_id, (modified_at, file_id, line_no)) AS kf "
        "FROM calls GROUP BY campanha, numero, operador, data_ligacao, subclassificacao) GROUP BY kf) km "
        "ON km.kf = c.file_id GROUP BY c.file_id"),
}

_SCORE = (
    "SELECT operador, count(*) AS total_ligacoes, count(*) FILTER (WHERE nao_classificada) AS nao_classificadas, "
    f"{_r1(_pct('count(*) FILTER (WHERE nao_classificada)', 'count(*)'))} AS pct_nao_classificada, "
    f"{_RATE} AS pct_produtivas FROM labelled WHERE operador IS NOT NULL GROUP BY ALL"
)
REFERENCE_SQL["rank_agents_by_unclassified"] = _with(
    "SELECT row_number() OVER (ORDER BY pct_nao_classificada DESC, total_ligacoes DESC, operador) AS rank, * "
    f"FROM ({_SCORE})")
REFERENCE_SQL["rank_agents_by_volume"] = _with(
    "SELECT row_number() OVER (ORDER BY total_ligacoes DESC, pct_nao_classificada, operador) AS rank, * "
    f"FROM ({_SCORE})")
REFERENCE_SQL["agent_page"] = _with(
    "SELECT *, row_number() OVER (ORDER BY pct_nao_classificada DESC, total_ligacoes DESC, operador) AS rank_ofensor, "
    "row_number() OVER (ORDER BY total_ligacoes DESC, pct_nao_classificada, operador) AS rank_volume "
    f"FROM ({_SCORE})")

REFERENCE_SQL["agent_hourly_scorecard"] = _with(
    "SELECT operador, hora_ligacao, count(*) AS n_calls, sum(y) AS n_positivas, "
    f"{_RATE} AS taxa_positiva FROM labelled WHERE operador IS NOT NULL AND hora_ligacao BETWEEN 8 AND 17 "
    "GROUP BY ALL")
REFERENCE_SQL["mailing_exhaustion"] = _with(
    "SELECT campanha, mailing, count(*) AS n_calls, count(DISTINCT telefone) AS n_telefones, "
    "max(n) AS max_tentativas, min(data_ligacao_data) AS first_date, max(data_ligacao_data) AS last_date FROM ("
    "SELECT *, count(*) OVER (PARTITION BY campanha, mailing, telefone) AS n FROM ("
    "SELECT *, CASE WHEN length(d1) IN (11, 12) AND starts_with(d1, '0') THEN substr(d1, 2) ELSE d1 END AS telefone "
    "FROM (SELECT *, CASE WHEN length(d0) IN (12, 13) AND starts_with(d0, '55') THEN substr(d0, 3) ELSE d0 END AS d1 "
    "FROM (SELECT *, regexp_replace(numero, '[^0-9]', '', 'g') AS d0 FROM labelled WHERE mailing IS NOT NULL))) "
    "WHERE telefone IS NOT NULL AND telefone <> '') GROUP BY campanha, mailing")

# The newest 100 discovered files only: the manifest is cut before binding.
_LATEST_CTE = CALLS_CTE.replace(
    "WHERE ends_with(f.segs[-1], '.csv')),",
    "WHERE ends_with(f.segs[-1], '.csv') ORDER BY f.modified_at DESC, f.path LIMIT 100),",
)
assert _LATEST_CTE != CALLS_CTE
REFERENCE_SQL["load_latest_exports"] = (
    f"WITH {_LATEST_CTE}\n"
    "SELECT file_id, line_no, numero, mailing, operador, texto_integracao, finalizado, status, classificacao, "
    "subclassificacao, data_ligacao, data_ligacao_datetime, data_ligacao_data, hora_ligacao, faixa_horaria, "
    "ddd, campanha, ano_pasta, mes_pasta, arquivo_origem, tabulacao FROM calls"
)

# The digest over 5 to 30 January 2026: labels are decided over that period only.
_PERIOD_CTE = CALLS_CTE.replace(
    "FROM calls c WHERE c.data_ligacao_data IS NOT NULL),",
    "FROM calls c WHERE c.data_ligacao_data BETWEEN DATE '2026-01-05' AND DATE '2026-01-30'),",
)
assert _PERIOD_CTE != CALLS_CTE
REFERENCE_SQL["period_summary"] = (
    f"WITH {_PERIOD_CTE},\n"
    "tot AS (SELECT count(*) AS n FROM labelled),\n"
    f"camp AS (SELECT campanha, {_RATE} AS r FROM labelled GROUP BY ALL HAVING count(y) > 0 "
    "ORDER BY r DESC, campanha LIMIT 1),\n"
    f"ddd AS (SELECT ddd, {_RATE} AS r FROM labelled WHERE ddd IS NOT NULL GROUP BY ALL HAVING count(y) > 0 "
    "ORDER BY r DESC, ddd LIMIT 1)\n"
    "SELECT '05/01/2026 a 30/01/2026' AS periodo, tot.n AS total_ligacoes, camp.campanha AS melhor_campanha, "
    "camp.r AS taxa_campanha, ddd.ddd AS melhor_ddd, ddd.r AS taxa_ddd, "
    "concat_ws(chr(10), '- Período analisado: **05/01/2026 a 30/01/2026**.', "
    "CASE WHEN tot.n > 0 THEN '- Total de ligações no período e filtros atuais: **' || format('{:,}', tot.n) || '**.' END, "
    "CASE WHEN camp.campanha IS NOT NULL THEN '- Campanha com melhor taxa de tabulação positiva: **' || camp.campanha "
    "|| '** (' || format('{:.1f}', camp.r) || '%).' END, "
    "CASE WHEN ddd.ddd IS NOT NULL THEN '- DDD com melhor taxa positiva: **' || ddd.ddd "
    "|| '** (' || format('{:.1f}', ddd.r) || '%).' END) AS texto "
    "FROM tot LEFT JOIN camp ON true LEFT JOIN ddd ON true"
)

_PHONES = (
    "phones AS (SELECT *, CASE WHEN length(d1) IN (11, 12) AND starts_with(d1, '0') THEN substr(d1, 2) ELSE d1 END AS telefone "
    "FROM (SELECT *, CASE WHEN length(d0) IN (12, 13) AND starts_with(d0, '55') THEN substr(d0, 3) ELSE d0 END AS d1 "
    "FROM (SELECT *, regexp_replace(numero, '[^0-9]', '', 'g') AS d0 FROM labelled)))"
)

REFERENCE_SQL["redial_yield"] = _with(
    "SELECT tentativa, count(*) AS n_tentativas, sum(p)::BIGINT AS n_positivas, "
    "count(*) FILTER (WHERE p = 1 AND antes = 1) AS n_primeiras_positivas, "
    f"{_r1(_pct('sum(p)', 'count(*)'))} AS taxa_positiva FROM ("
    "SELECT p, row_number() OVER w AS tentativa, sum(p) OVER w AS antes FROM ("
    f"WITH {_PHONES} SELECT telefone, data_ligacao_datetime, max(y) AS p FROM phones "
    "WHERE telefone <> '' AND y IS NOT NULL GROUP BY ALL) "
    "WINDOW w AS (PARTITION BY telefone ORDER BY data_ligacao_datetime)) GROUP BY tentativa"
)

# After a final run over all landed files, the incremental store holds exactly
# the batch load.
REFERENCE_SQL["incremental_call_load"] = REFERENCE_SQL["load_calls"]

REFERENCE_SQL["mailing_overlap"] = (
    f"WITH {CALLS_CTE},\n" + _PHONES + ",\n"
    f"own AS (SELECT DISTINCT telefone, upper({_strip('mailing')}) AS lista FROM phones "
    f"WHERE telefone <> '' AND {_strip('mailing')} <> ''),\n"
    "sizes AS (SELECT lista, count(*) AS n FROM own GROUP BY lista)\n"
    "SELECT a.lista AS lista_a, b.lista AS lista_b, count(*) AS n_comuns, any_value(sa.n) AS n_a, any_value(sb.n) AS n_b "
    "FROM own a JOIN own b ON a.telefone = b.telefone AND a.lista < b.lista "
    "JOIN sizes sa ON sa.lista = a.lista JOIN sizes sb ON sb.lista = b.lista GROUP BY a.lista, b.lista"
)

REFERENCE_SQL["callback_queue"] = (
    f"WITH {CALLS_CTE},\n" + _PHONES + ",\n"
    "last AS (SELECT *, max(data_ligacao_datetime) OVER (PARTITION BY telefone) AS ultima, "
    "count(*) OVER (PARTITION BY telefone) AS n_calls FROM phones WHERE telefone <> ''),\n"
    f"rates AS (SELECT campanha, hora_ligacao, {_RATE} AS r FROM labelled WHERE hora_ligacao BETWEEN 8 AND 17 "
    "GROUP BY ALL HAVING count(y) > 0),\n"
    "best AS (SELECT campanha, hora_ligacao FROM rates QUALIFY row_number() OVER (PARTITION BY campanha ORDER BY r DESC, hora_ligacao) = 1)\n"
    "SELECT telefone, ultima, min(last.campanha) AS campanha, any_value(n_calls) AS n_calls, "
    "((SELECT max(data_ligacao_data) FROM labelled) - CAST(ultima AS DATE))::INTEGER AS dias_espera, "
    "arg_min(best.hora_ligacao, last.campanha) AS melhor_hora FROM last LEFT JOIN best ON best.campanha = last.campanha "
    "WHERE follow_up AND data_ligacao_datetime = ultima GROUP BY telefone, ultima"
)

REFERENCE_SQL["agent_adjusted_rate"] = _with(
    "SELECT operador, count(*) AS n_calls, sum(y)::BIGINT AS positivas, sum(m) AS esperadas, sum(y) / nullif(sum(m), 0) AS indice "
    "FROM (SELECT *, avg(y) OVER (PARTITION BY campanha, hora_ligacao) AS m FROM labelled "
    "WHERE operador IS NOT NULL AND y IS NOT NULL) GROUP BY operador")

REFERENCE_SQL["daily_rate_revisions"] = _with(
    "SELECT data_ligacao_data, data_chegada, n_novas, sum(n_novas) OVER w AS n_calls, "
    "(sum(p) OVER w)::DOUBLE / sum(n_novas) OVER w * 100 AS taxa_positiva, "
    "data_chegada = max(data_chegada) OVER (PARTITION BY data_ligacao_data) AS definitiva FROM ("
    "SELECT data_ligacao_data, CAST(modified_at AS DATE) AS data_chegada, count(*) AS n_novas, sum(y) AS p "
    "FROM labelled GROUP BY ALL) WINDOW w AS (PARTITION BY data_ligacao_data ORDER BY data_chegada)")

_MERGED = ("operador", "mailing", "texto_integracao", "finalizado", "status", "classificacao", "subclassificacao")
_CONSOLIDATED = (
    _PHONES.replace("FROM labelled", "FROM calls") + ",\n"
    "merged AS (SELECT max((modified_at, file_id, line_no)) AS k, campanha, tel AS telefone, data_ligacao_datetime, "
    + ", ".join(f"arg_max({c}, (modified_at, file_id, line_no)) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _MERGED)
    + ", count(DISTINCT (file_id, line_no)) AS n_versoes, count(DISTINCT subclassificacao) > 1 AS corrigida "
    "FROM (SELECT *, nullif(telefone, '') AS tel FROM phones) "
    "GROUP BY campanha, tel, data_ligacao_datetime, "
    "CASE WHEN tel IS NULL OR data_ligacao_datetime IS NULL THEN (file_id, line_no) END),\n"
    "consolidated AS (SELECT k[2] AS file_id, k[3] AS line_no, * EXCLUDE (k) FROM merged)\n"
)

REFERENCE_SQL["consolidated_calls"] = f"WITH {CALLS_CTE},\n" + _CONSOLIDATED + "SELECT * FROM consolidated"

REFERENCE_SQL["agent_shift_handover"] = (
    f"WITH {CALLS_CTE},\n" + _CONSOLIDATED +
    "SELECT operador, CAST(data_ligacao_datetime AS DATE) AS data_ligacao_data, "
    "CASE WHEN hour(data_ligacao_datetime) BETWEEN 8 AND 11 THEN 'Manhã (8-11)' "
    "WHEN hour(data_ligacao_datetime) BETWEEN 12 AND 17 THEN 'Tarde (12-17)' ELSE 'Fora do expediente' END AS faixa_horaria, "
    "file_id, line_no, campanha, telefone, data_ligacao_datetime, "
    "count(*) OVER (PARTITION BY operador, CAST(data_ligacao_datetime AS DATE), faixa_horaria) AS n_pendentes "
    "FROM consolidated WHERE operador IS NOT NULL AND data_ligacao_datetime IS NOT NULL AND ("
    f"subclassificacao IS NULL OR {_strip('subclassificacao')} = '' OR upper({_strip('subclassificacao')}) IN ("
    "SELECT term FROM dialer_vocabulary WHERE kind = 'unclassified'))"
)

REFERENCE_SQL["follow_up_conversion"] = (
    f"WITH {CALLS_CTE},\n" + _PHONES + ",\n"
    f"promised AS (SELECT telefone, data_ligacao_datetime AS em, upper({_strip('tabulacao')}) AS promessa, ddd FROM phones "
    "WHERE telefone <> '' AND follow_up AND y IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY telefone ORDER BY em, promessa, ddd) = 1),\n"
    "answered AS (SELECT p.telefone, any_value(p.ddd) AS ddd, any_value(p.promessa) AS promessa, count(c.telefone) > 0 AS rediscada, "
    "min(CAST(c.data_ligacao_datetime AS DATE)) FILTER (WHERE c.y = 1 AND NOT c.follow_up) - CAST(any_value(p.em) AS DATE) AS dias "
    "FROM promised p LEFT JOIN phones c ON c.telefone = p.telefone AND c.data_ligacao_datetime > p.em GROUP BY p.telefone)\n"
    "SELECT ddd, promessa, count(*) AS n_promessas, count(*) FILTER (WHERE rediscada) AS n_rediscadas, count(dias) AS n_convertidas, "
    f"{_r1(_pct('count(dias)', 'count(*)'))} AS taxa_conversao, avg(dias) AS dias_medios FROM answered GROUP BY ddd, promessa"
)

REFERENCE_SQL["anomaly_causes"] = (
    f"WITH {CALLS_CTE},\n"
    "daily AS (SELECT data_ligacao_data, count(*) AS n, sum(y) AS p, sum(y) / count(*) AS r FROM labelled GROUP BY ALL),\n"
    "odd AS (SELECT * FROM daily WHERE (SELECT count(r) >= 5 AND stddev_samp(r) > 0 FROM daily) "
    "AND abs(r - (SELECT avg(r) FROM daily)) > 1.5 * (SELECT stddev_samp(r) FROM daily)),\n"
    "long AS (" + " UNION ALL ".join(
        f"SELECT data_ligacao_data, '{c}' AS dimensao, CAST({c} AS VARCHAR) AS valor, y FROM labelled"
        for c in ("campanha", "ddd", "operador", "hora_ligacao")) + "),\n"
    "per_value AS (SELECT dimensao, valor, count(*) AS n, avg(y) AS q FROM long GROUP BY ALL),\n"
    "whole AS (SELECT count(*) AS n, avg(y) AS q FROM labelled),\n"
    "here AS (SELECT o.data_ligacao_data, o.n AS day_n, v.dimensao, v.valor, v.n, v.q, "
    "count(l.dimensao) AS n_calls, coalesce(sum(l.y), 0)::BIGINT AS positivas FROM odd o CROSS JOIN per_value v "
    "LEFT JOIN long l ON l.data_ligacao_data = o.data_ligacao_data AND l.dimensao = v.dimensao "
    "AND l.valor IS NOT DISTINCT FROM v.valor GROUP BY ALL)\n"
    "SELECT data_ligacao_data, dimensao, valor, n_calls, positivas, "
    "round(100 * (positivas - n_calls * here.q) / day_n, 6) AS efeito_taxa, "
    "round(100 * (n_calls / day_n - here.n / whole.n) * (here.q - whole.q), 6) AS efeito_mistura FROM here, whole"
)

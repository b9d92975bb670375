WITH r AS (SELECT *, round(taxa_alfabetizacao,2) t FROM municipal_results),
f AS (SELECT *, coalesce(length(id_municipio)=7,false) c, coalesce(NOT isnan(t) AND t BETWEEN 0 AND 100,false) ok, coalesce(ano BETWEEN 2020 AND 2030,false) y FROM r),
codes AS (SELECT left(id_municipio,6) s, min(id_municipio) full_code FROM f WHERE c AND ok AND y AND regexp_full_match(id_municipio,'[0-9]{7}') GROUP BY 1 HAVING count(DISTINCT id_municipio)=1),
fix AS (SELECT f.*, coalesce(full_code, trim(id_municipio,' ')) n FROM f LEFT JOIN codes ON trim(id_municipio,' ')=s WHERE NOT (c AND ok AND y))
SELECT id_municipio id_original, n id_municipio, ano, serie, rede, t taxa_alfabetizacao FROM fix WHERE length(n)=7 AND ok AND y

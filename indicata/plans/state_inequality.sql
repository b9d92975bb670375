WITH results AS (
    SELECT id_municipio, ano, round(CAST(CAST(taxa_alfabetizacao AS VARCHAR) AS DECIMAL(38,18)), 2) AS taxa
    FROM municipal_results
    WHERE length(id_municipio) = 7 AND NOT isnan(taxa_alfabetizacao) AND ano BETWEEN 2020 AND 2030 AND rede = '3' AND serie = 2
),
units AS (
    SELECT id_municipio, ano, CAST(round(CAST(sum(taxa) AS DOUBLE) / count(*) + 1e-9, 2) AS DECIMAL(10,2)) AS taxa
    FROM results WHERE taxa BETWEEN 0 AND 100 GROUP BY id_municipio, ano
)
SELECT s.uf AS sigla_uf, ano, count(*) AS municipios,
       round(CAST(sum(taxa) AS DOUBLE) / count(*) + 1e-9, 2) AS taxa_media,
       CAST(min(taxa) AS DOUBLE) AS taxa_min, CAST(max(taxa) AS DOUBLE) AS taxa_max,
       round(stddev_samp(CAST(taxa AS DOUBLE)), 2) AS taxa_desvio,
       round(100.0 * count(*) FILTER (taxa < 60) / count(*) + 1e-9, 2) AS pct_critico
FROM units JOIN (VALUES ('11','RO'),('12','AC'),('13','AM'),('14','RR'),('15','PA'),('16','AP'),('17','TO'),('21','MA'),('22','PI'),('23','CE'),('24','RN'),('25','PB'),('26','PE'),('27','AL'),('28','SE'),('29','BA'),('31','MG'),('32','ES'),('33','RJ'),('35','SP'),('41','PR'),('42','SC'),('43','RS'),('50','MS'),('51','MT'),('52','GO'),('53','DF')) AS s(prefixo, uf) ON substr(id_municipio, 1, 2) = s.prefixo
GROUP BY s.uf, ano

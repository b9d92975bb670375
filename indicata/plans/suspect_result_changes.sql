WITH uf AS (
  SELECT * FROM (VALUES ('11','RO'),('12','AC'),('13','AM'),('14','RR'),('15','PA'),('16','AP'),('17','TO'),('21','MA'),('22','PI'),
    ('23','CE'),('24','RN'),('25','PB'),('26','PE'),('27','AL'),('28','SE'),('29','BA'),('31','MG'),('32','ES'),('33','RJ'),('35','SP'),
    ('41','PR'),('42','SC'),('43','RS'),('50','MS'),('51','MT'),('52','GO'),('53','DF')) t(prefixo, sigla_uf)
), taxas AS (
  SELECT id_municipio, ano, round(avg(round(taxa_alfabetizacao, 2)::DECIMAL(18, 2)::DECIMAL(38, 10))::DECIMAL(38, 10), 2)::DECIMAL(18, 2) AS taxa
  FROM municipal_results
  WHERE length(id_municipio) = 7 AND ano BETWEEN 2020 AND 2030 AND rede = '3' AND serie = 2
    AND NOT isnan(taxa_alfabetizacao) AND round(taxa_alfabetizacao, 2) BETWEEN 0 AND 100
  GROUP BY ALL
), mudancas AS (
  SELECT sigla_uf, t.id_municipio, t.ano, a.taxa AS taxa_anterior, t.taxa, t.taxa - a.taxa AS variacao
  FROM taxas t JOIN taxas a ON a.id_municipio = t.id_municipio AND a.ano = t.ano - 1 JOIN uf ON prefixo = left(t.id_municipio, 2)
), limites AS (
  SELECT sigla_uf, ano, quantile_cont((variacao * 100)::DOUBLE, 0.25) AS q1, quantile_cont((variacao * 100)::DOUBLE, 0.75) AS q3
  FROM mudancas GROUP BY ALL
)
SELECT sigla_uf, id_municipio, ano, taxa_anterior, taxa, variacao,
  round(q1 - 1.5 * (q3 - q1)) / 100 AS limite_inferior, round(q3 + 1.5 * (q3 - q1)) / 100 AS limite_superior,
  variacao * 100 < q1 - 1.5 * (q3 - q1) OR variacao * 100 > q3 + 1.5 * (q3 - q1) AS suspeito
FROM mudancas JOIN limites USING (sigla_uf, ano)

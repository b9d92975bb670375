WITH linhas AS (
  SELECT *, round(taxa_alfabetizacao, 2) AS t FROM municipal_results
  WHERE length(id_municipio) = 7 AND ano BETWEEN 2020 AND 2030 AND rede = '3' AND serie = 2
    AND NOT isnan(taxa_alfabetizacao) AND round(taxa_alfabetizacao, 2) BETWEEN 0 AND 100
), f AS (
  SELECT id_municipio, ano, avg(t) AS taxa,
    avg(proporcao_aluno_nivel_0) FILTER (NOT isnan(proporcao_aluno_nivel_0)) AS proporcao_aluno_nivel_0,
    avg(proporcao_aluno_nivel_8) FILTER (NOT isnan(proporcao_aluno_nivel_8)) AS proporcao_aluno_nivel_8
  FROM linhas GROUP BY ALL
), estados AS (
  SELECT left(id_municipio, 2) AS prefixo, ano, avg(taxa) AS taxa_uf FROM f
  WHERE left(id_municipio, 2) IN ('11','12','13','14','15','16','17','21','22','23','24','25','26','27','28','29','31','32','33','35','41','42','43','50','51','52','53')
  GROUP BY ALL
), metas AS (
  SELECT id_municipio, ano, max(round(meta_alfabetizacao_2030, 2)) FILTER (NOT isnan(meta_alfabetizacao_2030)) AS meta
  FROM municipal_targets WHERE id_municipio IS NOT NULL AND ano BETWEEN 2020 AND 2030 GROUP BY ALL
)
SELECT f.id_municipio, f.ano, f.taxa, a.ano AS ano_anterior, a.taxa AS taxa_anterior, taxa_uf,
  f.proporcao_aluno_nivel_0, f.proporcao_aluno_nivel_8, m.meta AS meta_2030, p.taxa AS alvo
FROM f
LEFT JOIN f a ON a.id_municipio = f.id_municipio AND a.ano = (SELECT max(x.ano) FROM f x WHERE x.id_municipio = f.id_municipio AND x.ano < f.ano)
LEFT JOIN f p ON p.id_municipio = f.id_municipio AND p.ano = f.ano + 1
LEFT JOIN estados e ON e.prefixo = left(f.id_municipio, 2) AND e.ano = f.ano
LEFT JOIN metas m ON m.id_municipio = f.id_municipio AND m.ano = (SELECT max(x.ano) FROM metas x WHERE x.id_municipio = f.id_municipio AND x.ano <= f.ano)

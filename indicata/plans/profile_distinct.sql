SELECT 'municipal_results' AS tabela, 'id_municipio' AS coluna, count(DISTINCT id_municipio) AS distintos FROM municipal_results
UNION ALL SELECT 'state_results', 'sigla_uf', count(DISTINCT sigla_uf) FROM state_results

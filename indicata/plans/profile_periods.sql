SELECT 'municipal_results' AS tabela, list(DISTINCT ano ORDER BY ano) FILTER (WHERE ano IS NOT NULL) AS anos FROM municipal_results
UNION ALL
SELECT 'state_results' AS tabela, list(DISTINCT ano ORDER BY ano) FILTER (WHERE ano IS NOT NULL) AS anos FROM state_results
UNION ALL
SELECT 'national_targets' AS tabela, list(DISTINCT ano ORDER BY ano) FILTER (WHERE ano IS NOT NULL) AS anos FROM national_targets
UNION ALL
SELECT 'state_targets' AS tabela, list(DISTINCT ano ORDER BY ano) FILTER (WHERE ano IS NOT NULL) AS anos FROM state_targets
UNION ALL
SELECT 'municipal_targets' AS tabela, list(DISTINCT ano ORDER BY ano) FILTER (WHERE ano IS NOT NULL) AS anos FROM municipal_targets

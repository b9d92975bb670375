SELECT 'rede' AS coluna, rede AS valor, count(*) AS frequencia FROM municipal_results WHERE rede IS NOT NULL GROUP BY rede
UNION ALL SELECT 'serie', CAST(serie AS VARCHAR), count(*) FROM municipal_results WHERE serie IS NOT NULL GROUP BY serie
UNION ALL SELECT 'ano', CAST(ano AS VARCHAR), count(*) FROM municipal_results WHERE ano IS NOT NULL GROUP BY ano

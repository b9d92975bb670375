SELECT CASE WHEN taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao) THEN 'SEM_DADO'
            WHEN taxa_alfabetizacao < 60 THEN 'CRITICO' WHEN taxa_alfabetizacao < 75 THEN 'ATENCAO' ELSE 'NORMAL' END AS risco,
       count(*) AS linhas
FROM municipal_results WHERE rede = '3' GROUP BY 1

SELECT 'taxa_alfabetizacao' AS coluna, count(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END) AS count, (CASE WHEN isnan(avg(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END)) THEN avg(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END) ELSE round((avg(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS mean, (CASE WHEN isnan(stddev_samp(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END)) THEN stddev_samp(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END) ELSE round((stddev_samp(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS std, (CASE WHEN isnan(min(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END)) THEN min(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END) ELSE round((min(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS min,
       (CASE WHEN isnan(quantile_cont(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END, 0.25)) THEN quantile_cont(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END, 0.25) ELSE round((quantile_cont(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END, 0.25))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS p25, (CASE WHEN isnan(quantile_cont(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END, 0.5)) THEN quantile_cont(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END, 0.5) ELSE round((quantile_cont(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END, 0.5))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS p50, (CASE WHEN isnan(quantile_cont(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END, 0.75)) THEN quantile_cont(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END, 0.75) ELSE round((quantile_cont(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END, 0.75))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS p75, (CASE WHEN isnan(max(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END)) THEN max(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END) ELSE round((max(CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS max
FROM municipal_results
UNION ALL
SELECT 'media_portugues' AS coluna, count(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END) AS count, (CASE WHEN isnan(avg(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END)) THEN avg(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END) ELSE round((avg(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS mean, (CASE WHEN isnan(stddev_samp(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END)) THEN stddev_samp(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END) ELSE round((stddev_samp(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS std, (CASE WHEN isnan(min(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END)) THEN min(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END) ELSE round((min(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS min,
       (CASE WHEN isnan(quantile_cont(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END, 0.25)) THEN quantile_cont(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END, 0.25) ELSE round((quantile_cont(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END, 0.25))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS p25, (CASE WHEN isnan(quantile_cont(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END, 0.5)) THEN quantile_cont(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END, 0.5) ELSE round((quantile_cont(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END, 0.5))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS p50, (CASE WHEN isnan(quantile_cont(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END, 0.75)) THEN quantile_cont(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END, 0.75) ELSE round((quantile_cont(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END, 0.75))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS p75, (CASE WHEN isnan(max(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END)) THEN max(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END) ELSE round((max(CASE WHEN NOT isnan(media_portugues) THEN media_portugues END))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) AS max
FROM municipal_results

-- The columns of method_accuracy_model that do not come from the model.
-- uses: detected_events
SELECT metodo_identificacao, count(DISTINCT id_pessoa) AS people_found
FROM detected_events GROUP BY 1

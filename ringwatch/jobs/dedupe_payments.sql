SELECT DISTINCT ON (tx_id) tx_id, nameOrig, nameDest, step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, loaded_at FROM payments

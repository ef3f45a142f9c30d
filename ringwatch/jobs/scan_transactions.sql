-- begins with graph.cte
SELECT tx_id, nameOrig, nameDest, step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest FROM g

SELECT pharmacy_name, drug_id, recent.restock_needed AS recent_need, recent.priority AS recent_priority,
       history.restock_needed AS history_need, history.priority AS history_priority,
       recommended_restock AS alert_need, urgency AS alert_urgency,
       list_unique([recent.priority, history.priority, replace(urgency, 'CRITICAL', 'URGENT')]) = 1 AS tiers_agree
FROM {{restock_recent}} AS recent
FULL JOIN {{restock_history}} AS history USING (pharmacy_name, drug_id)
FULL JOIN {{restock_alerts}} USING (pharmacy_name, drug_id)

SELECT * FROM staged_payer_transitions

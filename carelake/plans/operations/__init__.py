"""Operations reports on the relational model: stays, diagnoses, clinicians and departments."""

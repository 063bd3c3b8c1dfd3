"""DataFrame -> DataFrame operators for cleaning, auditing and analysing deals."""

"""Restartable file-landing streams for the keyed trip load and the employee upsert."""

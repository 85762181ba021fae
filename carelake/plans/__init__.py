"""The hospital's batch work, one package per subject.

In each package the ``queries`` module holds the entry points that take a session and a landing
folder. Its ``sql`` folder states the same results independently, in SQL, for the tests.
"""

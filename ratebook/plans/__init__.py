"""The jobs and reports. Each takes a session and the ``source`` of the input tables.

Most also take a ``target``, the root of a warehouse. Jobs that write keep their tables there;
without one they run as a trial, in a new warehouse in the shared checkpoint folder. Reports
given a target read its history and logs in place of the source's.
"""

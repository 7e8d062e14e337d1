"""CLI entry point for the corpus jobs: `python -m tillhouse.llm JOB --data-dir DIR`."""

from tillhouse.cli import run_command
from tillhouse.llm.decontamination import benchmark_overlap
from tillhouse.llm.fingerprints import snapshot_changes
from tillhouse.llm.language_models import cross_entropy_differences
from tillhouse.llm.licenses import license_findings
from tillhouse.llm.mixing import source_mix
from tillhouse.llm.quality import quality_scores
from tillhouse.llm.repeated_passages import repeated_bytes
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.toxicity import toxicity_scores
from tillhouse.llm.warc import archived_pages, read_warc

JOBS = [
    read_warc,
    archived_pages,
    quality_scores,
    toxicity_scores,
    cross_entropy_differences,
    license_findings,
    snapshot_changes,
    near_duplicate_groups,
    repeated_bytes,
    benchmark_overlap,
    source_mix,
]

if __name__ == "__main__":
    run_command("tillhouse.llm", "Prepare a text corpus for training.", JOBS, None)
